"""Quality filtering: remove non-prose lines, then drop documents with too much text removed.

All rules are built-in, row-level Spark expressions, so the job is a single scan without a shuffle.
Rows are evaluated independently; duplicate rows get identical results.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from candlemill.llm.corpus import (
    restore_document_schema,
    evaluate_once,
    pack_other_columns,
    select_texts,
)

LINE_RULES = ("boilerplate", "navigation", "punctuation")

_WHITESPACE = " \t\n\v\f\r"
_SYMBOL = "[#*$%&|<>]"
_SYMBOL_OR_EMPHASIS_MARK = "[#*$%&|<>!?]"
_SENTENCE_END = "[.!?…؟।][\"'”’“»)\\]]*( |$)|[。！？]|:$"
_MENU_SEPARATOR = " [|>»›•·/] "

# Site navigation labels that make up an entire line.
_MENU_LABEL = (
    r"(?i)^\W*(home|menu|search|(log|sign) ?(in|out|up)|(next|previous)( page)?|read more"
    r"|back to top|skip to (main )?content|contact us|about us|share this)\W*$"
)
# Phrases found in legal notices, cookie banners and placeholder text.
_BOILERPLATE_NOTICE = (
    r"(?i)all rights reserved|©|privacy policy|terms of (use|service)|cookie policy|uses? cookies"
    r"|enable javascript|lorem ipsum|subscribe to our|(licensed|released) under .*(license|cc by)"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A trailer is text after a line's last sentence, such as a credit."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_lost_percent: int = 30
    max_mark_percent: int = 10
    longest_notice: int = 160
    longest_menu_item: int = 30
    longest_trailer: int = 60


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each document's ``doc_id``, filter result, cleaned text and quality metrics.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts over the original text.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``base_failed``: the text has too few words, or too many repeated words.
    - ``n_<rule>_lines``: removed lines, counted under the first matching rule in ``LINE_RULES``.
    - ``lost_chars``: total length of removed lines. ``clean_text`` has the rest, including blanks.
    - ``kept``: the base checks passed and removed text is within the limit. False for empty texts.

    Null texts are treated as empty, rows with a null id are dropped, extra columns are ignored, and
    empty input returns no rows.
    """
    return _apply_quality_rules(select_texts(docs), rules).drop("text")


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with rejected lines removed."""
    valid_docs = _apply_quality_rules(
        select_texts(docs, pack_other_columns(docs)), rules
    ).filter("kept")
    return restore_document_schema(
        valid_docs.withColumnRenamed("clean_text", "new_text"), docs
    )


def _apply_quality_rules(texts: DataFrame, rules: QualityRules) -> DataFrame:
    words = array_remove(split(regexp_replace("text", r"[\x09-\x0D]", " "), " "), "")
    lines = transform(split("text", "\n"), lambda line: _label_line(line, rules))
    # Emit the metrics from a generator so they are computed once, regardless of downstream filters.
    for metrics in (
        evaluate_once(words, _compute_word_metrics),
        evaluate_once(lines, _compute_line_metrics),
    ):
        texts = texts.select("*", inline(array(metrics)))
    base_failed = expr(
        f"n_words < {rules.min_words} "
        f"OR 100 * n_repeat_words > {rules.max_repeated_percent} * n_words"
    )
    within_loss_limit = expr(
        f"100 * lost_chars <= {rules.max_lost_percent} * bigint(length(text))"
    )
    n_symbols = regexp_count("text", lit(_SYMBOL)).cast("long")
    return texts.withColumns(
        {
            "n_symbols": n_symbols,
            "base_failed": base_failed,
            "kept": ~base_failed & within_loss_limit,
        }
    )


def _label_line(line: Column, rules: QualityRules) -> Column:
    label = evaluate_once(
        btrim(line, lit(_WHITESPACE)), lambda trimmed: _classify_line(trimmed, rules)
    )
    return struct(line.alias("line"), label.alias("verdict"))


def _classify_line(line: Column, rules: QualityRules) -> Column:
    """Label a trimmed line with the first rule it violates, or as ``blank`` or ``prose``."""
    length = F.length(line).cast("long")
    is_short = length <= rules.longest_notice
    is_menu = evaluate_once(
        regexp_count(line, lit(_MENU_SEPARATOR)).cast("long") + 1,
        lambda n_items: (n_items >= 3) & (length <= n_items * rules.longest_menu_item),
    )
    is_symbol_heavy = evaluate_once(
        regexp_count(line, lit(_SYMBOL_OR_EMPHASIS_MARK)).cast("long"),
        lambda n_marks: (n_marks >= 4)
        & (100 * n_marks > rules.max_mark_percent * length),
    )
    suffix = substring(line, -rules.longest_trailer, rules.longest_trailer)
    return (
        when(line == "", "blank")
        .when(is_short & line.rlike(_BOILERPLATE_NOTICE), "boilerplate")
        .when(is_menu | (is_short & line.rlike(_MENU_LABEL)), "navigation")
        .when(is_symbol_heavy | ~suffix.rlike(_SENTENCE_END), "punctuation")
        .otherwise("prose")
    )


def _compute_line_metrics(lines: Column) -> Column:
    def filter_lines(*labels: str) -> Column:
        return F.filter(lines, lambda line: line["verdict"].isin(*labels))["line"]

    non_blank = filter_lines("prose", *LINE_RULES)
    return struct(
        (_array_size(non_blank) - _array_size(array_distinct(non_blank))).alias(
            "n_dup_lines"
        ),
        *(
            _array_size(filter_lines(rule)).alias(f"n_{rule}_lines")
            for rule in LINE_RULES
        ),
        _total_length(filter_lines(*LINE_RULES)).alias("lost_chars"),
        array_join(filter_lines("prose", "blank"), "\n").alias("clean_text"),
    )


def _compute_word_metrics(words: Column) -> Column:
    repeated_positions = flatten(
        transform(_find_repeated_trigrams(words), lambda pos: sequence(pos, pos + 2))
    )
    return struct(
        _array_size(words).alias("n_words"),
        _total_length(words).alias("word_chars"),
        _array_size(array_distinct(repeated_positions)).alias("n_repeat_words"),
    )


def _find_repeated_trigrams(words: Column) -> Column:
    """Return the start positions of word trigrams that occur more than once.

    Sorting packed integers (hash in the high bits, position in the low bits) narrows the search to
    a few candidates. Only those are then sorted by their text to rule out hash collisions.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def pack_hash_and_position(_: Column, pos: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(pos)), 31).bitwiseOR(pos)

    def resolve_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(concat_ws(" ", *get_trigram(pos)).alias("words"), pos.alias("at"))

    packed_keys = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), pack_hash_and_position
    )
    candidates = transform(
        _find_duplicates_by_key(packed_keys, lambda packed: shiftright(packed, 31)),
        resolve_trigram,
    )
    return _find_duplicates_by_key(candidates, lambda candidate: candidate["words"])[
        "at"
    ]


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key is not unique. Sorting the items must also order them by key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return evaluate_once(sort_array(items), filter_adjacent_duplicates)


def _array_size(items: Column) -> Column:
    return size(items).cast("long")


def _total_length(strings: Column) -> Column:
    return F.length(array_join(strings, "")).cast("long")
