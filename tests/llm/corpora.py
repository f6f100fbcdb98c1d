"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "\n\n",
    "one",
    "  two  words  ",
    "Ünï ÇÖDÉ,\u00a0 no\u2003break\u0085 漢字。 🙂🙂 \u200b",
    "it's  they'll\r\n\r\nend <|endoftext|> 12,345.6\0",
)

# Column names that operators use internally, plus one that requires quoting.
COLLIDING_COLUMNS = (
    *(
        "text_hash",
        "others",
        "new_text",
        "kept",
        "n_words",
        "n_lines",
        "spans",
        "start",
        "ids",
    ),
    *(
        "class_id",
        "copy",
        "bucket",
        "offset",
        "row",
        "word",
        "score",
        "code",
        "shard",
        "a.b c",
    ),
)

# Split each task's input into many Arrow batches, and stop AQE from coalescing small shuffles into
# one partition.
SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


def generate_prose(seed: int, n_words: int, line_words: int = 20) -> str:
    """Generate lines of random words, each line ending in a period."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "tu",
        "ra",
        "sé",
        "vo",
        "shi",
        "ban",
        "dor",
        "ël",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return "\n".join(" ".join(line) + "." for line in batched(words, line_words))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal ones; they must not affect results."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in COLLIDING_COLUMNS))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame with colliding columns from (id, text) pairs."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    )
    records = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in rows
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(records, schema))
    return with_colliding_columns(
        df.coalesce(3).selectExpr("*", "string(NULL) AS source")
    )


def make_numbered_documents(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    """Build documents with list indices as ids, plus one extra document with a null id."""
    return make_documents(spark, [*enumerate(texts), (None, generate_prose(-1, 60))])


def load_sample_texts(data_dir: str) -> list[str]:
    """Load the sample document texts as a list indexed by ``doc_id``."""
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect all rows, sorted by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row["doc_id"])
