from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from quayload import BadColumnNames, clean_columns, map_columns
from quayload.functions.names import clean_name, clean_name_values, find_column
from tests.support import collect_sorted_rows


def create_df_with_columns(spark, *names):
    return spark.range(1).select(
        [lit(index).alias(name) for index, name in enumerate(names)]
    )


@pytest.mark.parametrize(
    "raw, cleaned",
    [
        ("Ship-Mode", "shipmode"),
        ("Total ($)", "total_"),
        ("2nd  Leg\tNo.", "2nd__leg\tno"),
        ("Région", "rgion"),
        ("###", ""),
    ],
)
def test_clean_name_removes_special_characters(raw, cleaned):
    assert clean_name(raw) == cleaned


@given(st.text())
def test_clean_name_is_idempotent(name):
    assert clean_name(clean_name(name)) == clean_name(name)


def test_clean_name_values_matches_clean_name(spark):
    names = [
        "".join(map(chr, range(start, start + 64))) for start in range(0, 0x3100, 64)
    ]
    df = spark.createDataFrame([(name,) for name in names], "name string")
    for name, cleaned in collect_sorted_rows(
        df.withColumn("cleaned", clean_name_values(col("name")))
    ):
        assert cleaned == clean_name(name)


def test_cleans_all_column_names(spark):
    cleaned_df = clean_columns(
        create_df_with_columns(spark, "Cust Key", "a.b", "`Nation#`")
    )
    assert cleaned_df.columns == ["cust_key", "ab", "nation"]


@pytest.mark.parametrize(
    "names, culprit", [(["A-B", "ab"], "A-B"), (["ok", "$$$"], r"\$\$\$")]
)
def test_rejects_duplicate_or_empty_cleaned_names(spark, names, culprit):
    with pytest.raises(BadColumnNames, match=culprit):
        clean_columns(create_df_with_columns(spark, *names))


def test_mapping_renames_simultaneously_and_ignores_case_and_unknown_paths(spark):
    mapping = {
        "a": "b",
        "b": "a",
        "City": "Location.Name",
        "second": "location.name",
        "x": "none",
    }
    mapped_df = map_columns(
        create_df_with_columns(spark, "a", "b", "location_name", "rest"), mapping
    )
    assert mapped_df.columns == ["b", "a", "City", "rest"]
    assert collect_sorted_rows(mapped_df) == [(0, 1, 2, 3)]


def test_rejects_mapping_to_existing_column_name(spark):
    with pytest.raises(BadColumnNames):
        map_columns(create_df_with_columns(spark, "a", "b"), {"B": "a"})


def test_find_column_matches_raw_or_cleaned_name():
    assert find_column(["last_update"], "Last Update") == "last_update"
    assert find_column(["LAST_UPDATE"], "last_update") == "LAST_UPDATE"
    with pytest.raises(BadColumnNames):
        find_column(["A-B", "A.B"], "ab")
