"""Test tokenization, packing and token files against the tokenizers library on unsplit texts."""

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm import packing, queries, stream_vbyte
from candlemill.llm.token_files import (
    MAGIC,
    read_blocks,
    read_token_files,
    write_token_files,
)
from candlemill.llm.tokenizing import ID_TYPE, tokenize, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    make_numbered_documents,
    generate_prose,
    load_sample_texts,
)


def get_token_ids(row):
    return np.frombuffer(row.ids, ID_TYPE).tolist()


def compute_crc32(ids):
    return zlib.crc32(np.array(ids, ID_TYPE).tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_segmenting_texts_preserves_token_ids(spark, name):
    rng = random.Random(0)
    fragments = [*"aZ ,.'\n\r\t1éÿ×漢🙂\u00a0\u0085\u3000\x1c\0", "  ", "the", "'s"]
    fragments += [*'"$-(<|_÷жÀ', "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(5_000)]
    texts += [*EDGE_CASE_TEXTS, generate_prose(0, 50_000), "x" * 20_000]
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    rows = collect_sorted_by_id(
        tokenize(
            make_numbered_documents(spark, texts), get_tokenizer_path(name), end_id=7
        )
    )
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids + [7]
        for text in texts
    ]
    assert [get_token_ids(row) for row in rows] == expected


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(fill_levels):
        return sum(
            n * n for level, n in Counter(fill_levels.values()).items() if level < 12
        )

    packer = packing.LevelArray(12)
    fill_levels = Counter()
    for length in lengths:
        candidates = [
            candidate
            for candidate in [*fill_levels, "new"]
            if fill_levels[candidate] + length <= 12
        ]
        min_cost = min(
            sum_of_squares(fill_levels + Counter({candidate: length}))
            for candidate in candidates
        )
        sequence_id, offset = packer.place(length)
        assert offset == fill_levels[sequence_id] <= 12 - length
        fill_levels[sequence_id] += length
        assert sum_of_squares(fill_levels) == min_cost


def test_packed_sequences_contain_each_token_exactly_once(
    spark, in_small_pieces, tokenizer_path, library_ids
):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                " a" * 63,
                " a" * 64,
                *(generate_prose(n, n) for n in range(90)),
            ]
        )
    )
    rows += [rows[20], (500, generate_prose(0, 3_000))]
    docs = make_documents(spark, [*rows, (None, "no id")])
    tokens_df = tokenize(docs, tokenizer_path, end_id=1)
    packed_df = packing.pack_documents(tokens_df, shards=3, capacity=64)
    layout = sorted(packed_df.collect())
    assert (
        sorted(
            packing.pack_documents(
                tokens_df.repartition(2), shards=3, capacity=64
            ).collect()
        )
        == layout
    )

    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 9, 64).collect()
    }
    actual = [
        (
            chunk.doc_id,
            chunk.start + pos,
            get_token_ids(sequences[chunk.sequence_id])[chunk.offset + pos],
        )
        for chunk in layout
        for pos in range(chunk.length)
    ]
    expected = [
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate(library_ids(text) + [1])
    ]
    assert sorted(actual) == sorted(expected)
    assert sum(row.n_tokens for row in sequences.values()) == len(expected)
    for row in sequences.values():
        assert get_token_ids(row)[row.n_tokens :] == [9] * (64 - row.n_tokens)


def test_sample_corpus_packs_contiguously_with_little_padding(
    spark, sample_corpus, library_ids
):
    ids = [library_ids(text) + [1] for text in load_sample_texts(sample_corpus)]
    chunks = queries.packing_layout(spark, sample_corpus).collect()
    chunks.sort(key=lambda chunk: (chunk.sequence_id, chunk.offset))
    fill_levels = []
    for _, sequence_chunks in groupby(chunks, lambda chunk: chunk.sequence_id):
        fill_levels.append(0)
        for chunk in sequence_chunks:
            assert (chunk.offset, chunk.doc_tokens) == (
                fill_levels[-1],
                len(ids[chunk.doc_id]),
            )
            assert chunk.ids_crc32 == compute_crc32(
                ids[chunk.doc_id][chunk.start :][: chunk.length]
            )
            fill_levels[-1] += chunk.length
    assert max(fill_levels) <= 2048 and sum(fill_levels) == sum(
        map(len, ids)
    ) > 0.98 * 2048 * len(fill_levels)


def test_stream_vbyte_byte_layout_for_single_group():
    control, data = stream_vbyte.encode(np.array([255, 256, 65_536, 2**32 - 1]))
    assert control.tolist() == [0b11_10_01_00]
    assert data.tobytes().hex() == "ff" + "0001" + "000001" + "ffffffff"


@given(st.lists(st.tuples(*[st.integers(0, 2**32 - 1)] * 4)))
def test_stream_vbyte_round_trip(groups):
    values = np.array(groups, np.uint32).ravel()
    assert np.array_equal(stream_vbyte.decode(*stream_vbyte.encode(values)), values)


def test_token_files_store_ids_in_document_order(
    spark, in_small_pieces, tmp_path, tokenizer_path, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 20_000),
        *(generate_prose(n, n) for n in range(60)),
    ]
    rows = [(n * 37 % 101 - 50, text) for n, text in enumerate(texts)] + [
        (2**62 + 1, "twice")
    ] * 2
    output_dir = tmp_path / "a b+[1]%41"
    tokens_df = tokenize(
        make_documents(spark, [*rows, (None, "no id")]), tokenizer_path, end_id=2
    )
    write_token_files(tokens_df, str(output_dir), tokens_per_file=20_000)

    expected = sorted((doc_id, library_ids(text) + [2]) for doc_id, text in rows)
    token_stream = [token for _, ids in expected for token in ids]
    files = sorted(output_dir.glob("*.tokens"))
    assert len(files) > 3
    assert [
        token for file in files for *_, ids in read_blocks(str(file)) for token in ids
    ] == token_stream
    top_ranked_id = np.frombuffer(files[0].read_bytes(), ID_TYPE, 1, len(MAGIC) + 8)[0]
    assert top_ranked_id == Counter(token_stream).most_common(1)[0][0]

    stored_rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    assert [(row.doc_id, get_token_ids(row)) for row in stored_rows] == expected
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(ids) for _, ids in expected[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(tokens_df, str(output_dir))


def test_sample_corpus_export_matches_reference_and_is_compact(
    spark, sample_corpus, tmp_path, library_ids
):
    ids = [library_ids(text) + [2] for text in load_sample_texts(sample_corpus)]
    starts = list(accumulate(map(len, ids), initial=0))
    actual = collect_sorted_by_id(
        queries.token_file_export(spark, sample_corpus, str(tmp_path / "tokens"))
    )
    assert actual == [
        (doc_id, starts[doc_id], len(token_ids), compute_crc32(token_ids))
        for doc_id, token_ids in enumerate(ids)
    ]
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*/*.tokens"))
        < 1.6 * starts[-1]
    )


def test_handles_empty_input(spark, tmp_path, tokenizer_path):
    docs = make_documents(spark, [])
    tokens_df = tokenize(docs, tokenizer_path, end_id=1)
    assert (
        packing.pack_documents(tokens_df, packing.estimate_shard_count(docs)).count()
        == 0
    )
    write_token_files(tokens_df, str(tmp_path / "tokens"))
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == 0
