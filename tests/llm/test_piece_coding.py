"""Test the transducer's shortest-path encoding against sentencepiece, and round-trip decoding."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from candlemill.llm.piece_coding import PieceCodec, decode_pieces, encode_pieces
from candlemill.llm.piece_model import load_piece_model
from candlemill.llm.queries import PIECE_MODEL
from candlemill.llm.tokenizing import get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    make_numbered_documents,
    load_sample_texts,
)

# Serialized protobuf fields. Appending one to a model file overrides that setting.
UNIGRAM = b"\x12\x02\x18\x01"
REMOVE_EXTRA_WHITESPACE = b"\x1a\x02\x20\x01"
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
WORD_MODEL = b"\x12\x02\x18\x03"


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(PIECE_MODEL)


def write_model_variant(model_path, tmp_path, override):
    path = tmp_path / "variant.model"
    path.write_bytes(Path(model_path).read_bytes() + override)
    return str(path)


def generate_random_texts(count):
    rng = random.Random(0)
    fragments = [
        *"aeinst .,=-\n\r\t1é漢🙂\U0010fffd▁",
        "   ",
        "the",
        "tion",
        "<s>",
        "<0x41>",
        "====",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]


@pytest.mark.parametrize("change", [b"", REMOVE_EXTRA_WHITESPACE, NO_DUMMY_PREFIX])
def test_bpe_token_ids_match_sentencepiece(model_path, tmp_path, change):
    path = write_model_variant(model_path, tmp_path, change)
    texts = [*generate_random_texts(3_000), *(" " * n for n in range(70))]
    reference = SentencePieceProcessor(model_file=path)
    codec = PieceCodec(load_piece_model(path))
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(
        texts, num_threads=1
    )


def test_unigram_path_scores_match_sentencepiece(model_path, tmp_path):
    path = write_model_variant(model_path, tmp_path, UNIGRAM + NO_DUMMY_PREFIX)
    texts = [
        text.replace(" ", "").replace("▁", "") for text in generate_random_texts(1_000)
    ]
    reference = SentencePieceProcessor(model_file=path)
    codec = PieceCodec(load_piece_model(path))
    encoded = codec.encode(pa.array(texts))
    assert codec.decode(encoded).to_pylist() == texts
    for ids, expected in zip(
        encoded.to_pylist(), reference.encode(texts, num_threads=1)
    ):
        assert sum(map(reference.get_score, ids)) == sum(
            map(reference.get_score, expected)
        )


def test_rejects_unsupported_model_type(model_path, tmp_path):
    with pytest.raises(ValueError, match="word or character model"):
        load_piece_model(write_model_variant(model_path, tmp_path, WORD_MODEL))


def test_dataframe_encode_decode_round_trip(spark, model_path, sample_corpus):
    texts = [*EDGE_CASE_TEXTS, "ab" * 20_000, *load_sample_texts(sample_corpus)[:300]]
    expected_texts = [text or "" for text in texts]
    encoded_df = encode_pieces(make_numbered_documents(spark, texts), model_path)
    rows = collect_sorted_by_id(encoded_df)
    assert [row.ids for row in rows] == SentencePieceProcessor(
        model_file=model_path
    ).encode(expected_texts)
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in rows)
    assert [
        row.text for row in collect_sorted_by_id(decode_pieces(encoded_df, model_path))
    ] == expected_texts


def test_literal_whitespace_marker_flags_each_duplicate_row_as_lossy(spark, model_path):
    rows = encode_pieces(make_documents(spark, [(1, "a▁b")] * 2), model_path).collect()
    assert [row.lossless for row in rows] == [False, False]


def test_decoding_handles_null_special_and_invalid_ids(spark, model_path):
    id_lists = [None, [], [1, None, -5, 10**6, 3 + ord("A"), 2], [3 + 0xC3]]
    encoded_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id int, ids array<int>"
    )
    decoded_df = decode_pieces(encoded_df, model_path)
    assert [row.text for row in collect_sorted_by_id(decoded_df)] == [
        "",
        "",
        "A",
        "\ufffd",
    ]


def test_handles_empty_input(spark, model_path):
    assert (
        decode_pieces(
            encode_pieces(make_documents(spark, []), model_path), model_path
        ).count()
        == 0
    )
