"""Test line filters, document filters, and quality metrics against a pure-Python reference."""

import random
import re
from collections import Counter

from candlemill.llm.quality import assess_quality, clean_documents
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    make_numbered_documents,
    generate_prose,
    load_sample_texts,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

JUNK_LINES = {
    "All rights reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "News | Sport | Weather | Contact.": "navigation",
    "  Back to top ": "navigation",
    "a heading without a stop": "punctuation",
    f"It starts well. {'and then goes on ' * 4}": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
}


def reference_metrics(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_reference(spark, sample_corpus):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices("ab#🙂  \n\r", k=300)) for _ in range(50)]
    long_texts = [generate_prose(1, 100_000), "again " * 50_000]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *long_texts,
        *load_sample_texts(sample_corpus)[:300],
    ]
    rows = collect_sorted_by_id(
        assess_quality(make_numbered_documents(spark, texts)).select(
            "doc_id", *METRIC_COLUMNS
        )
    )
    assert [row[1:] for row in rows] == [reference_metrics(text) for text in texts]


def test_each_rule_removes_only_matching_lines(spark):
    body = generate_prose(1, 100) + ' [3]\n\nShe asked: "Is 5% & more enough?"\r'
    rows = collect_sorted_by_id(
        assess_quality(
            make_numbered_documents(spark, [f"{line}\n{body}" for line in JUNK_LINES])
        )
    )
    for row, (line, rule) in zip(rows, JUNK_LINES.items(), strict=True):
        assert (row[f"n_{rule}_lines"], row.lost_chars) == (1, len(line))
        assert row.kept and row.clean_text == body


def test_document_filters_at_threshold_boundaries(spark):
    body = generate_prose(1, 60).ljust(699)
    junk_line_texts = [f"{body}\n{'x' * n_removed}" for n_removed in (300, 301)]
    repetitive_texts = [
        f"{'so ' * n_repeats}{generate_prose(2, 30)}" for n_repeats in (30, 31)
    ]
    rows = collect_sorted_by_id(
        assess_quality(
            make_numbered_documents(
                spark,
                [
                    generate_prose(3, 50),
                    generate_prose(3, 49),
                    *junk_line_texts,
                    *repetitive_texts,
                ],
            )
        )
    )
    assert [row.kept for row in rows] == [True, False] * 3


def test_cleaning_preserves_other_columns_and_duplicate_rows(spark):
    body = generate_prose(1, 80)
    docs = make_documents(spark, [(1, f"Home\n{body}")] * 2 + [(2, None), (None, body)])
    assert (
        clean_documents(docs).collect()
        == make_documents(spark, [(1, body)] * 2).collect()
    )


def test_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(clean_documents(make_numbered_documents(spark, ["text"])))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_handles_empty_input(spark):
    assert assess_quality(make_documents(spark, [])).count() == 0
