"""Test line deduplication against a pure-Python reference implementation.

Covers lines whose occurrences span range partition and batch boundaries.
"""

import random
from collections import defaultdict

import duckdb
import pytest

from candlemill.llm import queries, queries_sql
from candlemill.llm.line_dedup import drop_common_lines, build_keep_bitmaps
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    make_numbered_documents,
)


def reference_line_dedup(texts, min_documents, keep_first):
    lines_by_doc = [(text or "").split("\n") for text in texts]
    occurrences_by_line = defaultdict(list)
    for doc_id, doc_lines in enumerate(lines_by_doc):
        for position, line in enumerate(doc_lines):
            occurrences_by_line[line.encode().strip().lower()].append(
                (doc_id, position)
            )
    common_groups = [
        group
        for key, group in occurrences_by_line.items()
        if key and len(dict(group)) >= min_documents
    ]
    dropped = {
        occurrence for group in common_groups for occurrence in group[keep_first:]
    }
    return [
        "\n".join(
            line
            for position, line in enumerate(doc_lines)
            if (doc_id, position) not in dropped
        )
        for doc_id, doc_lines in enumerate(lines_by_doc)
    ]


@pytest.mark.parametrize(
    "min_documents, keep_first", [(10, False), (2, True), (1, True), (60, False)]
)
def test_matches_reference_implementation(
    spark, in_small_pieces, min_documents, keep_first
):
    rng = random.Random(0)
    line_pool = [f"line {n}" for n in range(15)] + [
        "",
        " LINE 1\r",
        "É",
        "é",
        "\u00a0line 2",
    ]
    texts = [
        "\n".join([*rng.choices(line_pool, k=3), *["everywhere"] * 4])
        for _ in range(60)
    ]
    texts += [*EDGE_CASE_TEXTS, "alone\n" * 30, "long " * 100_000]
    rows = collect_sorted_by_id(
        drop_common_lines(
            make_numbered_documents(spark, texts), min_documents, keep_first
        )
    )
    assert [row.text for row in rows] == reference_line_dedup(
        texts, min_documents, keep_first
    )
    assert all(
        row.n_chars == len(row.text) and row.n_lines == "n_lines" for row in rows
    )


def test_keep_bitmaps_are_run_length_encoded(spark):
    docs = make_documents(spark, [(1, "xx\né"), (2, "a\né\nxx\nXX\nc")])
    first, second = collect_sorted_by_id(build_keep_bitmaps(docs, min_length=2))
    assert (first.n_lines, first.n_dropped, first.keep_runs) == (2, 0, [(0, 2)])
    assert (second.n_lines, second.n_dropped, second.keep_runs) == (
        5,
        2,
        [(0, 2), (4, 1)],
    )


def test_counts_documents_by_distinct_id_and_text(spark):
    docs = make_documents(
        spark, [(1, "own"), (1, "own"), (2, "both\nb"), (2, "a\nboth")]
    )
    rows = drop_common_lines(docs, keep_first=False).select("doc_id", "text").collect()
    assert sorted(rows) == [(1, "own"), (1, "own"), (2, "a"), (2, "b")]


def test_common_line_report_matches_reference_sql(spark, sample_corpus):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_corpus}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.COMMON_LINE_REPORT).fetchall()
    assert sorted(queries.common_line_report(spark, sample_corpus).collect()) == sorted(
        expected
    )


def test_handles_empty_input(spark):
    assert drop_common_lines(make_documents(spark, [])).count() == 0
