"""Encode and decode DataFrames with SentencePiece, producing the same ids as the reference library.

Both operations run in a single pass without a shuffle and map rows one-to-one, duplicates included.
"""

from collections.abc import Iterator
from dataclasses import asdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from candlemill.llm.batches import (
    Batches,
    to_bytes_list,
    to_binary_array,
    rebatch_by_size,
    flat,
    lengths_to_offsets,
    delete_elements,
)
from candlemill.llm.corpus import select_texts
from candlemill.llm.piece_model import PieceModel, load_piece_model
from candlemill.llm.piece_transducer import PieceTransducer
from candlemill.llm.tokenizing import encode_in_segments

_BATCH_BYTES = 2 << 20


class PieceCodec:
    """A SentencePiece encoder and decoder that can be reused across batches."""

    def __init__(self, model: PieceModel):
        self._transducer = PieceTransducer(model)
        self._adds_prefix = model.adds_prefix
        self._solved: dict[bytes, bytes] = {}
        bytes_by_id = {
            piece_id: piece.encode() for piece, piece_id in model.pieces.items()
        }
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(model.byte_ids)
        }
        self._outputs = pa.array(
            [bytes_by_id.get(i, b"") for i in range(len(model.scores) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        transducer = self._transducer
        data, offsets = transducer.normaliser.apply(texts)
        boundaries = transducer.returns_to_root(data)
        ids, id_offsets = encode_in_segments(
            data, offsets, boundaries, transducer.shortest_path, self._solved
        )
        return pa.ListArray.from_arrays(id_offsets, ids.view(np.int32))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text by inverting the transducer's mapping."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.minimum(ids.view(np.uint32), len(self._outputs) - 1)
        data, piece_offsets = flat(self._outputs.take(ids))
        offsets = piece_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        if self._adds_prefix:
            text_starts = offsets[:-1][np.diff(offsets) > 0]
            data, offsets = delete_elements(
                data, offsets, text_starts[data[text_starts] == ord(" ")]
            )
        texts = to_bytes_list(to_binary_array(data, offsets))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode documents, returning ``doc_id``, ``ids``, ``n_tokens`` and ``lossless``.

    ``lossless`` is true if decoding reproduces the text. An empty text has no ids. A literal
    SentencePiece space marker in the text decodes to a plain space.

    Null texts are treated as empty, rows with a null id are dropped, extra columns are ignored, and
    empty input returns no rows.
    """
    encode = partial(_encode_batches, _broadcast_model(docs.sparkSession, model_path))
    schema = "doc_id long, ids array<int>, n_tokens long, lossless boolean"
    return select_texts(docs).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Null lists, null ids and ids with no text decode to empty strings. Invalid UTF-8 becomes U+FFFD.
    """
    decode = partial(
        _decode_batches, _broadcast_model(encoded.sparkSession, model_path)
    )
    rows = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "cast(ids AS array<int>) AS ids"
    )
    return rows.mapInArrow(decode, "doc_id long, text string")


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    return spark.sparkContext.broadcast({"model": asdict(load_piece_model(path))})


def _get_codec(shared: Broadcast) -> PieceCodec:
    """Build the codec once per worker, caching it in the broadcast value reused across tasks."""
    if "codec" not in shared.value:
        shared.value["codec"] = PieceCodec(PieceModel(**shared.value["model"]))
    return shared.value["codec"]


def _encode_batches(shared: Broadcast, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        ids = _get_codec(shared).encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "lossless": pc.equal(_get_codec(shared).decode(ids), batch["text"]),
            }
        )


def _decode_batches(shared: Broadcast, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.set_column(1, "text", _get_codec(shared).decode(batch["ids"]))
