from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quayload.llm import queries
from quayload.llm.decontamination import (
    TilingConfig,
    drop_contaminated,
    mark_contamination,
)
from quayload.llm.tiling import greedy_string_tiling
from tests.llm.samples import (
    make_documents,
    replace_words,
    make_prose,
    with_extra_columns,
    words,
)
from tests.support import get_data_dir, sort_rows, collect_sorted_rows, run_duckdb_sql

ITEM = words("item", 30)
TOKENS = st.lists(st.integers(2, 4), max_size=30)


def make_benchmark(spark, rows):
    return with_extra_columns(
        spark.createDataFrame(list(rows), "item_id long, text string"), "doc_id"
    )


def brute_force_tiles(item, text, min_match):
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for item_start in range(len(item)):
            for text_start in range(len(text)):
                matches = [a == b for a, b in zip(item[item_start:], text[text_start:])]
                length = [*matches, False].index(False)
                longest_match = (
                    (item_start, text_start, length)
                    if length > longest_match[2]
                    else longest_match
                )
        item_start, text_start, length = longest_match
        if length < min_match:
            return sorted(tiles)
        (
            item[item_start : item_start + length],
            text[text_start : text_start + length],
        ) = ("(" * length, ")" * length)
        tiles.append(longest_match)


@given(TOKENS, TOKENS, st.integers(1, 4))
@settings(deadline=None, max_examples=200)
def test_greedy_string_tiling_matches_brute_force(item, text, min_match):
    actual = greedy_string_tiling(
        np.array(item, np.uint64), np.array(text, np.uint64), min_match
    )
    assert actual == brute_force_tiles(item, text, min_match)


def test_seeding_and_block_splitting_preserve_all_matches(spark):
    rng = random.Random(0)
    items = [rng.choices("abcd", k=rng.randint(1, 12)) for _ in range(12)]
    texts = [rng.choices("abcd", k=rng.randint(0, 25)) for _ in range(40)]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            covered_tokens = sum(tile[2] for tile in brute_force_tiles(item, text, 3))
            expected += [(doc_id, item_id, covered_tokens / len(item))] * (
                2 * covered_tokens >= len(item)
            )
    marked_df = mark_contamination(
        make_documents(spark, enumerate(map(" ".join, texts))),
        make_benchmark(spark, enumerate(map(" ".join, items))),
        TilingConfig(min_match=3, block_bytes=400),
    )
    actual = collect_sorted_rows(
        marked_df.selectExpr("doc_id", "inline(matches)").drop("tiles")
    )
    assert actual == sort_rows(expected) and len(actual) > 20


def test_detects_reordered_and_edited_items_among_edge_case_rows(spark):
    reordered = " so ".join(
        " ".join(ITEM[start : start + 5]) for start in range(25, -1, -5)
    )
    contaminated_rows = [
        (1, f"{make_prose(1, 70_000)} {' '.join(ITEM)}"),
        (2, reordered),
        (2, reordered),
        (3, ", ".join(ITEM).upper()),
        (None, replace_words(" ".join(ITEM), 4, 2)),
    ]
    clean_rows = [
        (5, None),
        (6, ""),
        (2, make_prose(7, 50)),
        (8, " ".join(ITEM[:14] * 3)),
        (9, "too short"),
    ]
    benchmark_df = make_benchmark(
        spark, [*[(7, " ".join(ITEM))] * 2, (8, None), (9, "too short"), (None, "")]
    )
    docs_df = make_documents(
        spark, contaminated_rows + clean_rows, "key", "matches", "_found"
    )

    marked_df = mark_contamination(docs_df, benchmark_df).select(
        "doc_id", "contaminated", "matches.item_id"
    )
    expected = [(doc_id, True, [7]) for doc_id, _ in contaminated_rows] + [
        (doc_id, False, []) for doc_id, _ in clean_rows
    ]
    assert collect_sorted_rows(marked_df) == sort_rows(expected)
    decontaminated_rows = collect_sorted_rows(drop_contaminated(docs_df, benchmark_df))
    assert decontaminated_rows == sort_rows(
        (*row, "key", "matches", "_found") for row in clean_rows
    )


def test_empty_inputs_yield_no_contamination(spark):
    rows = [(1, " ".join(ITEM))]
    assert (
        collect_sorted_rows(
            drop_contaminated(make_documents(spark, rows), make_benchmark(spark, []))
        )
        == rows
    )
    assert mark_contamination(
        make_documents(spark, []), make_benchmark(spark, rows)
    ).isEmpty()


def test_report_flags_all_verbatim_matches_and_few_other_documents(spark):
    data_dir = get_data_dir("sf0.01")
    verbatim_sql = "SELECT doc_id FROM documents d SEMI JOIN benchmark b ON contains(d.text, b.text)"
    verbatim_doc_ids = set(run_duckdb_sql(verbatim_sql, data_dir)["doc_id"].to_pylist())
    report = collect_sorted_rows(queries.benchmark_contamination(spark, data_dir))
    assert len(report) == 1000 and verbatim_doc_ids
    assert verbatim_doc_ids <= {
        doc_id for doc_id, _, _, _, coverage in report if coverage == 1
    }
    assert sum(row[1] for row in report) < 1.5 * len(verbatim_doc_ids)
