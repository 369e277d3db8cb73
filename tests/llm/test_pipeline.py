"""Tests for the corpus pipeline, using synthetic documents."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.samples import (
    make_documents,
    replace_words,
    reference_token_ids,
    make_prose,
)
from tests.support import sort_rows, collect_sorted_rows

ITEM = make_prose("item", 30)
PASSAGE = make_prose("passage", 70)
LONG = make_prose("long", 20_000)
SHORT_TEXT = " ".join(map(str, range(60))) + "."
EDGE_CASE_ROWS = [(1, None), (2, ""), (None, LONG), (3, SHORT_TEXT), (3, SHORT_TEXT)]
CONFLICTING_COLUMN_NAMES = ["key", "_key", "kept", "matches", "length", "offset", "a.b"]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = spark.createDataFrame([(0, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, folder):
    texts = {doc_id: make_prose(doc_id, 80) for doc_id in range(1, 9)}
    rows = [
        (1, texts[1]),
        (2, f"Home | News | Contact\n{texts[2]}"),
        (3, texts[3].replace(" ", "!! ")),
        (4, texts[4]),
        (14, texts[4]),
        (24, replace_words(texts[4], 0, 1)),
        (5, f"{texts[5]} {PASSAGE}"),
        (6, f"{PASSAGE}\n{texts[6]}"),
        (7, f"{texts[7]} {ITEM}"),
    ]
    make_documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    token_ids_by_doc = defaultdict(list)
    for piece in sorted(corpus_pipeline.run(spark, folder).collect()):
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    expected = {
        1: texts[1],
        2: texts[2],
        4: texts[4],
        5: f"{texts[5]} ",
        6: f"\n{texts[6]}",
    }
    assert token_ids_by_doc == {
        doc_id: [*reference_token_ids(text), 2] for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality_rules", EDGE_CASE_ROWS[2:]),
        ("near_duplicates", EDGE_CASE_ROWS[:4]),
        ("repeated_passages", EDGE_CASE_ROWS),
        ("decontamination", EDGE_CASE_ROWS),
    ],
)
def test_cleaning_stage_handles_edge_case_rows_and_preserves_schema(
    spark, folder, name, expected
):
    def make_df(rows):
        extra_columns = {
            "lang": lit(None).cast("string"),
            "n_chars": length("text").cast("long"),
        }
        return make_documents(spark, rows, *CONFLICTING_COLUMN_NAMES).withColumns(
            extra_columns
        )

    cleaned_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_df(EDGE_CASE_ROWS), folder
    )
    assert cleaned_df.dtypes == make_df([]).dtypes and collect_sorted_rows(
        cleaned_df
    ) == collect_sorted_rows(make_df(expected))


def test_packing_stage_includes_every_edge_case_row(spark, folder):
    packed_df = corpus_pipeline.pack_sequences(
        spark, make_documents(spark, EDGE_CASE_ROWS, *CONFLICTING_COLUMN_NAMES), folder
    )
    expected = [(1, 1), (2, 1), (None, len(reference_token_ids(LONG)) + 1), (3, 124)]
    assert collect_sorted_rows(packed_df.groupBy("doc_id").sum("length")) == sort_rows(
        expected
    )


def test_pipeline_handles_empty_input(spark, folder):
    make_documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
