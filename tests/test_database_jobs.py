"""Test JDBC loads against a Derby database embedded in the Spark driver's JVM."""

from __future__ import annotations

import json
import uuid
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id
from pyspark.sql.types import LongType

from quayload import InvalidJob, plan_job, run_job
from quayload.operators.marks import Watermark
from quayload.sources.database import Database, QuerySource, SplitConfig
from quayload.sources.ranges import RangeColumn, balanced_ranges
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    parse_utc,
    collect_sorted_values,
)

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def url() -> str:
    return f"jdbc:derby:memory:tests;create=true;user=u{uuid.uuid4().hex[:12]}"


@pytest.fixture
def job(url, table):
    def build_job_json(**overrides) -> str:
        defaults = {
            "source_system": "jdbc",
            "jdbc_url": url,
            "query": "SELECT * FROM source",
        }
        return json.dumps({**defaults, "table_location": table.location, **overrides})

    return build_job_json


def test_full_load_filters_arbitrary_query_and_cleans_aliases(spark, url, job):
    spark.range(10).toDF("ID").write.jdbc(url, "source")
    query = 'SELECT id AS "Row No." FROM source WHERE id < 3 OR id > 7 -- both ends'
    loaded_df = run_job(
        spark, job(query=query, filter='"Row No." = 1 OR "Row No." > 4')
    ).read(spark)
    assert loaded_df.columns == ["row_no"] and collect_sorted_values(loaded_df) == [
        1,
        8,
        9,
    ]


@pytest.mark.parametrize(
    "declared, spark_type, mark, step",
    [
        ("BIGINT", "bigint", 2**60, 1),
        ("DATE", "date", date(2025, 3, 1), timedelta(days=1)),
        (
            "DATETIME",
            "timestamp_ntz",
            datetime(2025, 3, 9, 2, 30, 0, 5),
            ONE_MICROSECOND,
        ),
        (
            "TIMESTAMP",
            "timestamp",
            parse_utc("2025-03-01 00:00:00.000005"),
            ONE_MICROSECOND,
        ),
    ],
)
def test_typed_watermarks_filter_at_full_precision(
    spark, odd_zone, url, job, declared, spark_type, mark, step
):
    job_json = job(
        incremental_column="seen", inc_col_type=declared, split_column="seen"
    )
    for cursors in ([mark, None], [mark - step, mark, mark + step], []):
        source_df = spark.createDataFrame(
            [(cursor,) for cursor in cursors], f"SEEN {spark_type}"
        )
        source_df.write.jdbc(url, "source", "append")
        loaded_df = run_job(spark, job_json).read(spark)
    assert loaded_df.dtypes == [("seen", spark_type)] and collect_sorted_values(
        loaded_df
    ) == [mark, mark + step]


def test_rejects_timezone_naive_cursor_in_non_utc_jvm(spark, job):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("Europe/London"))
    try:
        with pytest.raises(InvalidJob, match="UTC"):
            plan_job(spark, job(incremental_column="seen", inc_col_type="DATETIME"))
    finally:
        timezone_class.setDefault(original_timezone)


def test_untyped_cursor_does_not_make_append_incremental(spark, job):
    assert plan_job(spark, job(incremental_column="id")).increment is None
    assert plan_job(
        spark, job(incremental_column="id", outputmode="incremental")
    ).increment


@pytest.mark.parametrize(
    "condition, ids", [("s.id = 1 OR s.id > 7", [16, 18]), (None, [14, 16, 18])]
)
def test_filter_placeholder_can_reference_unselected_columns(
    spark, url, job, condition, ids
):
    spark.range(10).toDF("ID").write.jdbc(url, "source")
    query = "SELECT 2 * s.id AS twice FROM source s WHERE s.id > 6 AND {filter}"
    assert (
        collect_sorted_values(
            run_job(spark, job(query=query, filter=condition)).read(spark)
        )
        == ids
    )


def test_rows_committed_between_range_reads_are_loaded_by_next_run(
    spark, url, job, table
):
    def insert_rows(*rows):
        spark.createDataFrame(rows, "SEQ int, PLACE int").write.jdbc(
            url, "source", "append"
        )

    insert_rows((1, 0), (2, 100))
    settings = {"incremental_column": "seq", "inc_col_type": "INT", "connections": 2}
    plan = plan_job(spark, job(split_column="place", **settings))
    incremental_df = plan.source.read_above(spark, "seq", Watermark())
    table.write(incremental_df.filter("place <= 50"))
    insert_rows((3, 0), (4, 100))
    table.write(incremental_df.filter("place > 50"))
    plan.run(spark)
    assert collect_sorted_values(table.read(spark)) == [1, 2, 3, 4]


@pytest.mark.parametrize("balanced", [False, True])
def test_incremental_read_is_evenly_partitioned_and_skips_scan_when_empty(
    spark, url, balanced
):
    spark.range(400).toDF("ID").write.jdbc(url, "source")
    split = SplitConfig("id", 4, balanced, bounds_query="SELECT id FROM source")
    source = QuerySource(Database(url), "SELECT * FROM source", split=split)
    incremental_df = source.read_above(spark, "id", Watermark("359", LongType()))
    partition_sizes = collect_sorted_values(
        incremental_df.groupBy(spark_partition_id()).count().select("count")
    )
    assert sum(partition_sizes) == 40 and max(partition_sizes) <= 11
    assert "JDBC" not in get_physical_plan(
        source.read_above(spark, "id", Watermark("399", LongType()))
    )


def test_lookback_is_applied_in_database(spark, url, job):
    cursor_settings = {"incremental_column": "seen", "inc_col_type": "timestamp(6)"}
    job_json = job(**cursor_settings, lookback_hours=2, key_columns="id")
    for hours in ([12], [9, 10]):
        rows = [(hour, parse_utc(f"2025-03-01 {hour:02}:00")) for hour in hours]
        spark.createDataFrame(rows, "ID int, SEEN timestamp").write.jdbc(
            url, "source", "append"
        )
        loaded_df = run_job(spark, job_json).read(spark)
    assert collect_sorted_values(loaded_df) == [10, 12]


def test_watermark_filter_is_pushed_down_to_database(spark, url):
    spark.range(10).toDF("ID").write.jdbc(url, "source")
    df = QuerySource(Database(url), "SELECT * FROM source").read(spark, col("id") > 7)
    assert "*GreaterThan(ID,7)" in get_physical_plan(df)


@pytest.mark.parametrize(
    "split",
    [
        SplitConfig("hot", 4),
        SplitConfig("hot", 4, balanced=True),
        SplitConfig("hot", 8, balanced=True, tiebreak="id"),
        SplitConfig(
            "hot", 4, balanced=True, bounds_query="SELECT hot FROM source WHERE id < 9"
        ),
        SplitConfig("unset", 4, balanced=True),
    ],
)
def test_partitioned_read_returns_each_row_exactly_once(spark, url, split):
    source_df = spark.range(300).selectExpr(
        "nullif(id, 7) AS ID",
        "CASE id % 3 WHEN 0 THEN id * id WHEN 1 THEN -5 END AS HOT",
        "CAST(NULL AS INT) AS UNSET",
    )
    source_df.write.jdbc(url, "source")
    result_df = QuerySource(Database(url), "SELECT * FROM source", split=split).read(
        spark
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(source_df)
    assert (
        len(set(collect_sorted_values(result_df.select(spark_partition_id()))))
        <= split.connections
    )


def test_tiebreak_column_splits_hot_and_null_keys(spark):
    key = expr("CASE id % 3 WHEN 0 THEN id * id WHEN 1 THEN 9 END")
    df = spark.range(6000).withColumn("k", key)
    skewed_column, unique_column = (
        RangeColumn.find(df.schema, name) for name in ("k", "id")
    )
    predicates = balanced_ranges(df, skewed_column, 12, tiebreak=unique_column)
    (partition_sizes,) = collect_sorted_rows(
        df.selectExpr(*[f"count_if({predicate})" for predicate in predicates])
    )
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1.5 * 6000 / 12


def test_plan_repr_does_not_expose_password(spark, job, monkeypatch):
    # Dummy password used only by this test.
    monkeypatch.setenv("SOURCE_PASSWORD", "made-up-password")
    plan = plan_job(spark, job(user="reader", password="env:SOURCE_PASSWORD"))
    assert plan.source.database.properties["password"] == "made-up-password"
    assert "made-up-password" not in repr(plan)
