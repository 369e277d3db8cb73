from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from quayload import InvalidJob, KeyedTable, Table, UnsafeWrite
from quayload.operators.versions import (
    get_latest_per_key,
    semi_join_on_keys,
    anti_join_on_keys,
)
from quayload.sinks.ledger import LedgeredTable
from quayload.sinks.quarantine import write_or_quarantine
from tests.support import (
    SPARK_EXCEPTIONS,
    inject_task_failure,
    list_data_files,
    sort_rows,
    get_physical_plan,
    fail_renames_after,
    collect_sorted_rows,
    parse_utc,
    collect_sorted_values,
)

VERSIONS_SCHEMA = "key string, version int, note string"
FILES_SCHEMA = "file_id bigint, arrived_at timestamp, file_content string"


def test_semi_and_anti_joins_are_null_safe(spark):
    nullable_df = spark.createDataFrame([(1,), (None,)], "id bigint")
    non_null_df = spark.range(2)
    assert collect_sorted_values(
        semi_join_on_keys(nullable_df, nullable_df, ["id"])
    ) == [1, None]
    assert collect_sorted_values(
        anti_join_on_keys(nullable_df, non_null_df, ["id"])
    ) == [None]
    assert collect_sorted_values(
        anti_join_on_keys(non_null_df, nullable_df, ["id"])
    ) == [0]


def test_deduplicates_rows_with_only_key_columns(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,)], "id int")
    assert collect_sorted_rows(get_latest_per_key(df, ["id"], ["id"])) == [
        (1,),
        (None,),
    ]


def test_out_of_order_upserts_keep_latest_row_per_key(spark, table):
    rng = random.Random(3)
    keys = [None, "", "hot", "hot", "hot", "Hot", "a", "b"]
    rows = [
        (rng.choice(keys), version, rng.choice([None, "x"])) for version in range(60)
    ]
    latest_by_key = {row[0]: row for row in rows}
    rng.shuffle(rows)
    target = KeyedTable(table, ["key"], newest_by=["version"])
    for batch in (rows[:20], rows[20:], rows[:20]):
        target.upsert(spark.createDataFrame(batch, VERSIONS_SCHEMA))
    assert collect_sorted_rows(target.read(spark)) == sort_rows(latest_by_key.values())


def test_upsert_prefers_incoming_row_on_tie_without_rewriting_files(spark, table):
    target = KeyedTable(table, ["id"], newest_by=["id"])
    target.overwrite(spark.range(20_000).withColumn("note", lit("old")))
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in list_data_files(table.data_path)
    }
    target.upsert(spark.range(0, 20_000, 1000).withColumn("note", lit("new")))
    assert {file: file.stat().st_mtime_ns for file in mtimes_before} == mtimes_before
    assert table.read(spark).count() == 20_020
    assert collect_sorted_rows(target.read(spark).groupBy("note").count()) == [
        ("new", 20),
        ("old", 19_980),
    ]
    assert "EqualTo(id,7)" in get_physical_plan(target.read(spark).filter("id = 7"))


def test_failed_upsert_leaves_table_unchanged(spark, table):
    target = KeyedTable(table, ["id"])
    target.overwrite(spark.range(10))
    with pytest.raises(SPARK_EXCEPTIONS):
        target.upsert(inject_task_failure(spark.range(20), 19))
    assert collect_sorted_values(target.read(spark)) == list(range(10))


def test_interrupted_compaction_deduplicates_on_retry_without_data_loss(spark, table):
    target = KeyedTable(table, ["id"])
    for end in (30, 40):
        target.upsert(spark.range(end))
    with fail_renames_after(1), pytest.raises(OSError):
        target.compact(spark)
    target.upsert(spark.range(35, 50))
    target.compact(spark)
    assert (
        collect_sorted_values(target.read(spark))
        == collect_sorted_values(table.read(spark))
        == list(range(50))
    )


def test_keyed_table_rejects_non_key_partition_column(table):
    with pytest.raises(InvalidJob):
        KeyedTable(replace(table, partition_by=("note",)), ["key"])


def test_sync_updates_table_to_match_each_snapshot(spark, table, tmp_path):
    target = KeyedTable(table, ["key"])
    change_log = Table(str(tmp_path / "changes"))
    unchanged_rows = [(f"k{i}", 1, "x") for i in range(8)]
    steps = [
        ([*unchanged_rows, ("a", 1, None), (None, 1, "x")], {"insert": 10}),
        (
            [*unchanged_rows, ("a", 1, ""), ("b", 1, "x")],
            {"insert": 1, "update": 1, "delete": 1},
        ),
        ([("a", 1, "")], {"delete": 9}),
        ([("a", 1, "")], {}),
        ([], {"delete": 1}),
    ]
    for snapshot, expected_counts in steps:
        changes_df = target.sync(
            spark.createDataFrame(snapshot, VERSIONS_SCHEMA), change_log
        )
        assert (
            dict(collect_sorted_rows(changes_df.groupBy("change_type").count()))
            == expected_counts
        )
        assert collect_sorted_rows(target.read(spark)) == sort_rows(snapshot)


def test_duplicate_file_content_is_loaded_once_across_runs_and_retries(
    spark, table, tmp_path
):
    target = LedgeredTable(
        table, Table(str(tmp_path / "ledger")), DataType.fromDDL("N int")
    )
    initial_df = spark.createDataFrame(
        [(n, parse_utc("2025-03-02"), "1\n2") for n in (2, 3)], FILES_SCHEMA
    )
    with fail_renames_after(0), pytest.raises(OSError):
        target.load(initial_df)
    with pytest.raises(UnsafeWrite, match="unfinished"):
        target.load(initial_df.filter("file_id = 3"))
    backdated_rows = [
        (1, parse_utc("2025-03-01"), "1\n2"),
        (4, parse_utc("2025-03-03"), "1\r\n2"),
    ]
    target.load(initial_df.union(spark.createDataFrame(backdated_rows, FILES_SCHEMA)))
    target.load(initial_df)

    assert collect_sorted_values(table.read(spark)) == [1, 1, 2, 2]
    ledger_df = target.ledger.read(spark).select(
        "file_id", "decision", "first_file_id", "landed_rows"
    )
    assert collect_sorted_rows(ledger_df) == [
        (1, "skipped", 2, 0),
        (2, "loaded", 2, 2),
        (3, "skipped", 2, 0),
        (4, "loaded", 4, 2),
    ]


def test_writes_valid_lines_and_quarantines_invalid_lines_idempotently(
    spark, table, tmp_path
):
    files_df = spark.createDataFrame(
        [(1, None, '1,"a,b"\n\nx,c\r2\r\n,')], FILES_SCHEMA
    )
    quarantine, schema = Table(str(tmp_path / "bad")), DataType.fromDDL(
        "`N#` int, text string"
    )
    for _ in range(2):
        write_or_quarantine(files_df, schema, table, quarantine, "monday")
    assert collect_sorted_rows(table.read(spark)) == [(1, "a,b"), (None, None)]
    assert collect_sorted_rows(quarantine.read(spark)) == [
        (1, 3, "bad_value", "n", "x,c"),
        (1, 4, "field_count", None, "2"),
    ]
