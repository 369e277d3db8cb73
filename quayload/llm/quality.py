"""Line-level quality filters: drop non-prose lines, then the documents that lose too much text.

Everything is a Spark SQL expression over one row, so there is no shuffle and no Python worker.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat_ws,
    exists,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from quayload.functions.evaluation import pushdown_barrier, bind_once
from quayload.llm.rows import unique_column_name, text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Sentence terminators, punctuation that is rare in prose, and separators between menu entries.
SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？؟।]"""
NOISY_PUNCTUATION_PATTERN = r"[!?#*$%&]"
MENU_SEPARATOR_PATTERN = r" [|>»›·•/] "
# Lowercase phrases typical of legal and technical notices on websites.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
    "we use cookies",
)
LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. A non-blank line fails on the first rule that matches:

    * navigation: it has two or more menu separators, and at most ``menu_entry_words`` per entry;
    * boilerplate: it has one of the ``notice_phrases`` and at most ``notice_chars`` characters;
    * punctuation: it has no sentence terminator, or its noisy punctuation marks exceed both three
      in total and one per two words.

    A document fails outright with fewer than ``min_words``, or with more than
    ``max_repeat_percent`` of its words in repeated trigrams. Otherwise it is rejected if its
    failing lines contain more than ``max_loss_percent`` of its characters.
    """

    menu_entry_words: int = 4
    notice_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    notice_chars: int = 200
    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss_percent: int = 30


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add metrics for the original text, line removal counts, ``clean_text`` and ``kept``.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``
    and ``base_failed``. The removal counts are ``n_<rule>_lines`` and ``removed_chars``.

    A null text is treated as empty: all counts are 0 and it is not kept. Blank lines are preserved
    and long texts are not truncated. Rows are assessed independently, regardless of their ids. Other
    columns are preserved unless a new column has the same name. Empty input produces empty output.
    """
    quality_col = unique_column_name(docs, "quality")
    assessed = _with_assessment(docs, quality_col, rules)
    fields = assessed.schema[quality_col].dataType.names
    return assessed.withColumns(
        {field: col(quality_col)[field] for field in fields}
    ).drop(quality_col)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with cleaned text and other columns unchanged."""
    quality_col = unique_column_name(docs, "quality")
    passing_docs = _with_assessment(docs, quality_col, rules).filter(
        col(quality_col)["kept"]
    )
    return passing_docs.withColumn("text", col(quality_col)["clean_text"]).drop(
        quality_col
    )


def _with_assessment(
    docs: DataFrame, output_col: str, rules: QualityRules
) -> DataFrame:
    temp_cols = [
        unique_column_name(docs, name)
        for name in ("words", "windows", "lines", "repeats", "lost")
    ]
    words, trigrams, lines, n_repeat_words, removed_chars = map(col, temp_cols)
    text = text_or_empty()

    def classify_line(line: Column) -> Column:
        return struct(line.alias("text"), _first_failed_rule(line, rules).alias("rule"))

    def filter_lines_by_rule(rule: str | None) -> Column:
        return F.filter(lines, lambda line: line["rule"].eqNullSafe(rule))["text"]

    failed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())["text"]
    exprs = [
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        _sorted_trigrams(words),
        transform(split(text, "\n"), classify_line),
        _count_repeated_words(trigrams).cast("long"),
        _count_chars(failed_lines),
    ]
    for name, expr in zip(temp_cols, exprs):
        docs = docs.withColumn(name, pushdown_barrier(expr))

    n_words = F.size(words).cast("long")
    nonblank_lines = F.filter(lines["text"], _has_word)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    within_loss_limit = 100 * removed_chars <= rules.max_loss_percent * _count_chars(
        lines["text"]
    )
    counts = {
        "n_words": n_words,
        "word_chars": _count_chars(words),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": bind_once(
            nonblank_lines, lambda arr: F.size(arr) - F.size(array_distinct(arr))
        ),
        "n_repeat_words": n_repeat_words,
        **{
            f"n_{rule}_lines": F.size(filter_lines_by_rule(rule)) for rule in LINE_RULES
        },
        "removed_chars": removed_chars,
    }
    assessment = struct(
        *[count.cast("long").alias(field) for field, count in counts.items()],
        base_failed.alias("base_failed"),
        (~base_failed & within_loss_limit).alias("kept"),
        array_join(filter_lines_by_rule(None), "\n").alias("clean_text"),
    )
    return docs.withColumn(output_col, pushdown_barrier(assessment)).drop(*temp_cols)


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule that a line fails, or null. Words are counted only when needed."""

    def count_matches(pattern: str) -> Column:
        return regexp_count(line, lit(pattern))

    def is_menu(n_separators: Column) -> Column:
        n_entries = n_separators + 1
        return (n_entries > 2) & (
            count_matches(WORD_PATTERN) - n_separators
            <= rules.menu_entry_words * n_entries
        )

    def is_boilerplate(lowercase_line: Column) -> Column:
        phrases = lit(list(rules.notice_phrases)).cast("array<string>")
        return exists(phrases, lambda phrase: lowercase_line.contains(phrase))

    is_short = length(line) <= rules.notice_chars
    is_noisy = bind_once(
        count_matches(NOISY_PUNCTUATION_PATTERN),
        lambda n: (n > 3) & (2 * n > count_matches(WORD_PATTERN)),
    )
    return (
        when(~_has_word(line), None)
        .when(bind_once(count_matches(MENU_SEPARATOR_PATTERN), is_menu), "navigation")
        .when(is_short & bind_once(lower(line), is_boilerplate), "boilerplate")
        .when(~line.rlike(SENTENCE_END_PATTERN) | is_noisy, "punctuation")
    )


def _has_word(line: Column) -> Column:
    return line.rlike(WORD_PATTERN)


def _count_chars(strings: Column) -> Column:
    return length(concat_ws("", strings)).cast("long")


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so that duplicates are adjacent."""
    size = F.size(words)
    shifted = [
        F.slice(words, start, size).alias(name) for start, name in enumerate("abc", 1)
    ]
    return sort_array(arrays_zip(*shifted, sequence(lit(0), size).alias("place")))


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_next(index: Column) -> Column:
        left = get(trigrams, index)
        right = get(trigrams, index + 1)
        return (
            (left["c"] == right["c"])
            & (left["b"] == right["b"])
            & (left["a"] == right["a"])
        )

    def get_word_positions(index: Column) -> Column:
        starts = [get(trigrams, index + offset)["place"] for offset in range(2)]
        return array(*[start + offset for start in starts for offset in range(3)])

    duplicate_indices = F.filter(sequence(lit(0), F.size(trigrams)), equals_next)
    return F.size(
        array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
    )
