"""Read and write binary files of token ids, sorted by document id.

Token ids are replaced by their frequency rank, so that most take one byte in ``stream_vbyte``. A
folder holds numbered ``.tokens`` files and a ``_manifest`` table, written last, that lists them.
All integers in a file are little-endian:

    file    = MAGIC, u64 number of ranks, u32 token id of each rank, blocks
    block   = u64 document count, u64 control byte count, u64 data byte count,
              i64 id of each document, i64 token count of each document, control bytes, data bytes

Each document is padded to a whole control byte, so that it can be decoded independently.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import stream_vbyte
from candlemill.llm.batches import (
    Batches,
    to_binary_array,
    rebatch_by_size,
    flat,
    lengths_to_offsets,
    concat_ranges,
)
from candlemill.llm.files import open_file, publish
from candlemill.llm.scratch import scratch
from candlemill.llm.stream_vbyte import GROUP_SIZE
from candlemill.llm.tokenizing import ID_TYPE
from candlemill.sources.filesystem import (
    qualify_path,
    create_new_folder,
    read_parquet_folders,
)

MAGIC = b"TOKSVB1\n"

_MANIFEST_SCHEMA = "file string, first_doc_id long, n_documents long, n_tokens long"
_BLOCK_BYTES = 512 << 10


def write_token_files(
    tokens: DataFrame, folder: str, tokens_per_file: int = 16_000_000
) -> None:
    """Write the result of ``tokenize`` to a new folder.

    Frequency ties are broken by token id. Rows with duplicate ``doc_id`` values are all written,
    consecutively. An empty text is stored as just its end token, extra columns are ignored, and
    empty input produces an empty manifest.
    """
    spark = tokens.sparkSession
    folder = create_new_folder(spark, folder)
    with scratch(spark) as materialise:
        tokens = materialise(tokens.select("doc_id", "ids"))
        counts = tokens.select("ids").mapInArrow(_count_ids, "id long, n long")
        totals = counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
        ranked = totals.sort_by([("n", "descending"), ("id", "ascending")])[
            "id"
        ].to_numpy()
        n_files = max(1, math.ceil(totals["n"].to_numpy().sum() / tokens_per_file))

        schema = "file int, doc_id long, n_tokens long, control binary, data binary"
        encoded = tokens.mapInArrow(
            partial(_encode_blocks, ranked, _compute_file_boundaries(tokens, n_files)),
            schema,
        )
        sorted_df = encoded.repartitionById(n_files, "file").sortWithinPartitions(
            *encoded.columns[1:]
        )
        manifest = sorted_df.mapInArrow(
            partial(_write_file, folder, ranked), _MANIFEST_SCHEMA
        )
        manifest.write.parquet(f"{folder}/_manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``n_tokens``, ``ids`` and global token offset ``start``."""
    manifest = read_parquet_folders(
        spark.read.schema(_MANIFEST_SCHEMA), f"{folder}/_manifest"
    )
    # The unpartitioned window is safe here because there is only one row per file.
    files = manifest.selectExpr(
        "file", "sum(n_tokens) OVER (ORDER BY file) - n_tokens AS start"
    )
    return files.repartition(max(1, manifest.count())).mapInArrow(
        partial(_read_files, qualify_path(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_blocks(path: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block's document ids, document lengths and token ids, without using Spark."""
    with open_file(path) as stream:

        def read_array(count: int, dtype: str) -> np.ndarray:
            return np.frombuffer(
                stream.read(count * np.dtype(dtype).itemsize), dtype, count
            )

        if stream.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        rank_to_id = read_array(int(read_array(1, "<u8")[0]), ID_TYPE)
        while header := stream.read(24):
            n_documents, control_bytes, data_bytes = np.frombuffer(
                header, "<u8", 3
            ).tolist()
            doc_ids, lengths = read_array(n_documents, "<i8"), read_array(
                n_documents, "<i8"
            )
            ranks = stream_vbyte.decode(
                read_array(control_bytes, "u1"), read_array(data_bytes, "u1")
            )
            padding = -lengths % GROUP_SIZE
            ranks = np.delete(
                ranks, concat_ranges(np.cumsum(lengths + padding) - padding, padding)
            )
            yield doc_ids, lengths, rank_to_id.take(ranks)


def _count_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "ids", 16 << 20):
        counts = np.bincount(flat(batch["ids"], ID_TYPE)[0])
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _compute_file_boundaries(tokens: DataFrame, n_files: int) -> np.ndarray:
    """Return the inclusive upper ``doc_id`` bound of every file except the last."""
    quantiles = [index / n_files for index in range(1, n_files)]
    return np.array(
        tokens.approxQuantile("doc_id", quantiles, 0.1 / n_files) if quantiles else []
    )


def _encode_blocks(
    ranked: np.ndarray, last_ids: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    id_to_rank = np.zeros(ranked.max(initial=0) + 1, np.uint32)
    id_to_rank[ranked] = np.arange(len(ranked))
    for batch in rebatch_by_size(batches, "ids", 2 * _BLOCK_BYTES):
        ids, offsets = flat(batch["ids"], ID_TYPE)
        lengths = np.diff(offsets)
        padding = -lengths % GROUP_SIZE
        ranks = np.insert(id_to_rank.take(ids), offsets[1:].repeat(padding), 0)
        control, data = stream_vbyte.encode(ranks)
        group_offsets = lengths_to_offsets((lengths + padding) // GROUP_SIZE)
        yield pa.record_batch(
            {
                "file": np.searchsorted(last_ids, batch["doc_id"].to_numpy()).astype(
                    np.int32
                ),
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "control": to_binary_array(control, group_offsets),
                "data": to_binary_array(
                    data,
                    lengths_to_offsets(stream_vbyte.DATA_BYTES.take(control))[
                        group_offsets
                    ],
                ),
            }
        )


def _write_file(
    folder: str, ranked: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    blocks = rebatch_by_size(batches, "data", _BLOCK_BYTES)
    if (first_block := next(blocks, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():08d}.tokens"
    n_documents = n_tokens = 0
    with publish(folder, name) as stream:
        stream.write(
            MAGIC + len(ranked).to_bytes(8, "little") + ranked.astype(ID_TYPE).tobytes()
        )
        for block in chain([first_block], blocks):
            doc_ids, lengths = (
                np.asarray(block[key], "<i8") for key in ("doc_id", "n_tokens")
            )
            control, data = flat(block["control"])[0], flat(block["data"])[0]
            header = np.array([len(block), len(control), len(data)], "<u8")
            stream.writelines([header, doc_ids, lengths, control, data])
            n_documents += len(block)
            n_tokens += lengths.sum()
    manifest_entry = [[name], first_block["doc_id"][:1], [n_documents], [n_tokens]]
    yield pa.record_batch(
        manifest_entry, ["file", "first_doc_id", "n_documents", "n_tokens"]
    )


def _read_files(folder: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = file["start"]
        for doc_ids, lengths, ids in read_blocks(f"{folder}/{file['file']}"):
            offsets = lengths_to_offsets(lengths)
            columns = [
                doc_ids,
                start + offsets[:-1],
                lengths,
                to_binary_array(ids, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
            start += offsets[-1]
