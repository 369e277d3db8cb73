from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from quayload import IncrementalTable, InvalidJob
from quayload.operators.marks import Watermark
from tests.support import (
    SPARK_EXCEPTIONS,
    inject_task_failure,
    list_data_files,
    get_physical_plan,
    fail_renames_after,
    collect_sorted_rows,
    parse_utc,
    collect_sorted_values,
)

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.mark.parametrize(
    "cursor_type, mark, step",
    [
        ("bigint", 2**62, 1),
        ("decimal(20,8)", Decimal("0.00000001"), Decimal("0.00000001")),
        ("date", date(1850, 1, 1), timedelta(days=1)),
        ("timestamp_ntz", datetime(2025, 3, 9, 2, 30), ONE_MICROSECOND),
        ("timestamp", parse_utc("2025-11-02 05:00"), ONE_MICROSECOND),
    ],
)
def test_loads_only_rows_strictly_above_watermark(
    spark, odd_zone, table, cursor_type, mark, step
):
    def create_source_df(*cursors):
        return spark.createDataFrame(
            [(cursor,) for cursor in cursors], f"seen_at {cursor_type}"
        )

    target = IncrementalTable(table, "Seen At")
    assert target.load(create_source_df(mark, None)) == Watermark()
    target.load(create_source_df(mark - step, mark, mark + step, None))
    assert collect_sorted_values(table.read(spark)) == [mark, mark + step]


def test_loads_all_rows_when_target_is_empty(spark, table):
    source_df = spark.range(-2, 0)
    table.create(spark, source_df.schema)
    IncrementalTable(table, "id").load(source_df, where="")
    assert collect_sorted_values(table.read(spark)) == [-2, -1]


def test_watermark_applies_to_both_branches_of_or_filter(spark, table):
    table.write(spark.range(5, 6))
    IncrementalTable(table, "id").load(spark.range(10), where="id = 1 OR id > 7")
    assert collect_sorted_values(table.read(spark)) == [5, 8, 9]


def test_write_or_commit_failure_does_not_lose_or_duplicate_rows(spark, table):
    target = IncrementalTable(table, "id")
    source_df = spark.range(0, 40, numPartitions=4)
    target.load(source_df.filter("id < 3"))
    with pytest.raises(SPARK_EXCEPTIONS):
        target.load(inject_task_failure(source_df, 5))
    assert target.mark(spark).text == "2"
    with fail_renames_after(3), pytest.raises(OSError):
        target.load(source_df)
    target.load(spark.range(45))
    assert collect_sorted_values(table.read(spark)) == list(range(45))


def test_corrupt_table_raises_instead_of_resetting_watermark(spark, table):
    table.write(spark.range(3))
    # Deliberately corrupt one data file.
    list_data_files(table.data_path)[-1].write_text("not parquet")
    with pytest.raises(SPARK_EXCEPTIONS):
        IncrementalTable(table, "id").mark(spark)


def test_lookback_inserts_late_rows_exactly_once(spark, table):
    def create_source_df(*rows):
        return spark.createDataFrame(rows, "key string, seq int")

    target = IncrementalTable(table, "seq", lookback=2, keys=["key"])
    target.load(create_source_df(("a", 9), ("b", 10)))
    for _ in range(2):
        target.load(
            create_source_df(
                ("a", 9), ("b", 10), ("c", 10), ("d", 8), ("too late", 7), ("e", None)
            )
        )
    assert collect_sorted_rows(table.read(spark)) == [
        ("a", 9),
        ("b", 10),
        ("c", 10),
        ("d", 8),
    ]
    with pytest.raises(InvalidJob):
        IncrementalTable(table, "seq", lookback=2)


def test_watermark_filter_is_pushed_down_to_scan(spark, table):
    table.write(spark.range(8))
    df = table.read(spark)
    incremental_df = df.filter(Watermark.of(df, "id").is_below(col("id")))
    assert "GreaterThan(id,7)" in get_physical_plan(incremental_df)
