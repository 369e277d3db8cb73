"""Tests for line- and document-level quality rules. The low-quality texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from quayload.llm import queries, queries_sql
from quayload.llm.quality import assess_quality, filter_by_quality
from tests.llm.samples import make_documents, make_prose
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_duckdb_sql,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text: str | None) -> tuple:
    content = (text or "").encode()
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(byte in b"#*$%&|<>" for byte in content),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "A ",
        "é😀",
        "#<",
        "\n",
        "\r",
        "\v\f",
        "\xa0",
        "\u2028",
        ".",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(200)]
    rows += [
        (-1, None),
        (None, "a a a a"),
        rows[99],
        (-2, make_prose(1, 30_000) + " " + make_prose(1, 9)),
    ]
    docs = make_documents(spark, rows, "n_words", "kept", "_words", "_quality")
    actual = collect_sorted_rows(
        assess_quality(docs).select("doc_id", *METRIC_COLUMNS, "_words")
    )
    assert actual == sort_rows(
        (doc_id, *compute_expected_metrics(text), "_words") for doc_id, text in rows
    )


def test_line_rules_remove_matching_lines_and_preserve_prose(spark):
    good_lines = [
        make_prose(1, 200),
        "",
        'She asked: "Is it 5% or 7%?"',
        "It ends here. 192.0.2.7",
        "これは文です。",
        f"Unlike a privacy policy, {make_prose(2, 40)}",
        f"{make_prose(3, 9)} | {make_prose(4, 9)} | {make_prose(5, 9)}",
    ]
    bad_lines = [
        "Home | About us | Contact.",
        "We use COOKIES.",
        "no sentence",
        "BUY!! THIS!! NOW!!",
    ]
    quality_df = assess_quality(
        make_documents(
            spark, [(1, "\n".join([*bad_lines[:2], *good_lines, *bad_lines[2:]]))]
        )
    )
    row = quality_df.first()
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (1, 1, 2)
    assert (row.clean_text, row.removed_chars) == (
        "\n".join(good_lines),
        len("".join(bad_lines)),
    ) and row.kept


def test_drops_documents_exceeding_removal_threshold_or_failing_base_rules(spark):
    text = make_prose(1, 100)[:699] + "."
    rows = [
        (1, f"{text}\n{'x' * 300}"),
        (2, f"{text}\n{'x' * 301}"),
        (3, make_prose(3, 49)),
    ]
    rows += [(4, None), (5, ""), (6, f"{text} {text}"), (None, text), (None, text)]
    docs = make_documents(spark, rows, "kept", "clean_text")
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df) == [
        (doc_id, text, "kept", "clean_text") for doc_id in (1, None, None)
    ]


def test_assess_quality_handles_empty_input(spark):
    assert assess_quality(make_documents(spark, [])).isEmpty()


def test_filter_plan_has_no_shuffle_or_python_udf_and_sorts_ngrams_once(spark):
    plan = get_physical_plan(
        queries.document_quality(spark, get_data_dir("sf0.001")).filter("kept")
    )
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("sort_array") == 1
    )


def test_document_quality_query_matches_sql_and_labels(spark):
    data_dir = get_data_dir("sf0.01")
    report_df = queries.document_quality(spark, data_dir)
    assert_matches_sql(report_df, queries_sql.DOCUMENT_QUALITY, data_dir)
    predictions = dict(
        collect_sorted_rows(
            report_df.filter("NOT base_failed").select("doc_id", "kept")
        )
    )
    labels = collect_sorted_rows(
        run_duckdb_sql("SELECT doc_id, quality = 1 FROM labels", data_dir)
    )
    label_matches = [
        predictions[doc_id] == is_good
        for doc_id, is_good in labels
        if doc_id in predictions
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
