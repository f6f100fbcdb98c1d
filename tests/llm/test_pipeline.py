"""Test that each corpus pipeline stage removes its injected defects and preserves clean text."""

import numpy as np
import pytest

import corpus_pipeline
from candlemill.llm.tokenizing import ID_TYPE
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_prose,
)


def get_packed_ids(spark, tmp_path, rows):
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    ids_by_doc = {}
    for chunk in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, ID_TYPE)
        )
    return ids_by_doc


def test_removes_injected_defects_and_preserves_clean_text(
    spark, tmp_path, library_ids
):
    clean_texts = {doc_id: generate_prose(doc_id, 150) for doc_id in range(20)} | {
        20: generate_prose(20, 30_000)
    }
    clean_texts |= {
        doc_id: f"{clean_texts[doc_id]} {generate_prose(97, 40, line_words=40)}"
        for doc_id in (16, 17)
    }
    passage = generate_prose(99, 51, line_words=51)
    dirty_texts = {
        **{
            doc_id: f"{clean_texts[doc_id]}\nA line that ten documents share."
            for doc_id in range(10)
        },
        10: f"Home | News | Shop\n{clean_texts[10]}",
        11: f"{clean_texts[11]} ({passage}).",
        12: f"{clean_texts[12]} [{passage}].",
        30: clean_texts[13],
        31: f"Nearly {clean_texts[14]}",
        32: "spam " * 200,
        33: generate_prose(33, 100).replace(" ", " | "),
    }
    rows = [
        *(clean_texts | dirty_texts).items(),
        (15, clean_texts[15]),
        (None, generate_prose(98, 80)),
    ]
    expected = clean_texts | {
        0: dirty_texts[0],
        11: f"{clean_texts[11]} ().",
        12: f"{clean_texts[12]} [].",
    }
    actual = get_packed_ids(spark, tmp_path, [*rows, *enumerate(EDGE_CASE_TEXTS, 40)])
    assert actual == {
        doc_id: library_ids(text) + [1] for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("quality_rules", [3, 3]),
        ("line_dedup", [0, 1, 2, 3, 3]),
        ("minhash_near_dedup", [0, 2, 3]),
        ("suffix_array_dedup", [0, 1, 2, 3, 3]),
        ("packing", [0, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_null_empty_and_duplicate_rows(spark, name, kept_ids):
    texts = [None, "", "short", generate_prose(0, 80)]
    docs = make_documents(spark, [*enumerate(texts), (3, texts[3]), (None, "no id")])
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    rows = collect_sorted_by_id(result_df)
    assert [row.doc_id for row in rows] == kept_ids
    if name != "packing":
        assert result_df.columns == docs.columns
        assert rows == collect_sorted_by_id(
            make_documents(
                spark, [(doc_id, texts[doc_id] or "") for doc_id in kept_ids]
            )
        )


def test_handles_empty_input(spark, tmp_path):
    assert get_packed_ids(spark, tmp_path, []) == {}
