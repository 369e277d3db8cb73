from __future__ import annotations

import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit, xxhash64

from quayload import (
    InvalidJob,
    SchemaMismatch,
    TableExists,
    TableName,
    UnfinishedLoad,
    UnsafeWrite,
)
from quayload.session import checkpoint_dataframe
from quayload.sinks.compaction import compact, file_counts
from quayload.sinks.family import child_table, write_parent_and_children
from quayload.sinks.incremental import read_watermarks
from quayload.sinks.staging import Load
from tests.support import (
    SPARK_EXCEPTIONS,
    inject_task_failure,
    list_data_files,
    fail_renames_after,
    collect_sorted_rows,
    collect_sorted_values,
)


@pytest.fixture
def name() -> TableName:
    return TableName("landed", f"db_{uuid.uuid4().hex}", "spark_catalog")


@pytest.mark.parametrize(
    "mode, expected",
    [("append", [0, 1, 1, 2]), ("overwrite", [1, 2]), ("ignore", [0, 1])],
)
def test_second_write_respects_save_mode(spark, table, name, mode, expected):
    table = replace(table, name=name)
    assert not table.exists(spark) and not name.exists(spark)
    assert table.write(spark.range(2), mode)
    assert spark.table(str(name)).count() == 2
    assert table.write(spark.range(1, 3), mode) == (mode != "ignore")
    assert (
        collect_sorted_values(table.read(spark))
        == collect_sorted_values(spark.table(str(name)))
        == expected
    )
    assert spark.catalog.currentDatabase() == "default"


def test_error_mode_and_unknown_modes_leave_table_unchanged(spark, table):
    table.write(spark.range(2), "error")
    with pytest.raises(TableExists):
        table.write(spark.range(5), "error")
    with pytest.raises(InvalidJob):
        table.write(spark.range(5), "upsert")
    assert collect_sorted_values(table.read(spark)) == [0, 1]


@pytest.mark.parametrize("table_format", ["orc", "avro", "json", "csv"])
def test_non_parquet_formats_preserve_types_in_path_and_catalog_reads(
    spark, table, name, table_format
):
    df = spark.sql(r"""SELECT 1 AS n, ' a,"\n' AS text, 1.50 AS price,
                   TIMESTAMP_NTZ '2025-03-01 01:02:03.000004' AS at""")
    table = replace(table, format=table_format, name=name)
    table.write(df)
    table.write(df, load=Load("w"))
    assert (
        collect_sorted_rows(table.read(spark))
        == collect_sorted_rows(name.read(spark))
        == collect_sorted_rows(df) * 2
    )


def test_connector_managed_format_is_written_directly(spark, table, name):
    connector = "org.apache.spark.sql.execution.datasources.orc.OrcFileFormat"
    table = replace(table, format=connector, name=name)
    table.create(spark, spark.range(0).schema)
    for _ in range(2):
        table.write(spark.range(2), load=Load("w", "0"))
    assert collect_sorted_values(name.read(spark)) == [0, 1]
    table.write(spark.range(5, 6), "overwrite")
    assert (
        collect_sorted_values(table.read(spark))
        == collect_sorted_values(spark.table(str(name)))
        == [5]
    )
    assert not Path(table.location, "layout.json").exists()


def test_append_matches_columns_by_name_and_enforces_schema(spark, table):
    table.write(spark.sql("SELECT 1 AS a, 'x' AS b"))
    with pytest.raises(SchemaMismatch, match="studio"):
        table.write(spark.sql("SELECT 1 AS a, 2 AS studio"))
    with pytest.raises(SchemaMismatch, match="'a' is string, but int"):
        table.write(spark.sql("SELECT '1' AS a"))
    with pytest.raises(SchemaMismatch, match="parquet"):
        replace(table, format="orc").write(spark.sql("SELECT 1 AS a"))
    table.write(spark.sql("SELECT 'y' AS B, 2 AS a"))
    table.write(spark.sql("SELECT 3 AS a"))
    table.write(spark.sql("SELECT 4 AS a, NULL AS b"))
    on_disk_df = spark.read.option("mergeSchema", True).parquet(table.data_path)
    assert collect_sorted_rows(on_disk_df) == [(1, "x"), (2, "y"), (3, None), (4, None)]


def test_rewrite_transforms_existing_rows_and_allows_schema_change(spark, table, name):
    table = replace(table, name=name)
    table.write(spark.range(2))
    table.rewrite(spark, lambda df: df.withColumn("twice", col("id") * 2))
    assert (
        collect_sorted_rows(table.read(spark))
        == collect_sorted_rows(spark.table(str(name)))
        == [(0, 0), (1, 2)]
    )


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_failed_write_leaves_table_unchanged(spark, table, mode):
    table.write(spark.range(2))
    files_before = list_data_files(table.data_path)
    with pytest.raises(SPARK_EXCEPTIONS):
        table.write(inject_task_failure(spark.range(10, 50), 49), mode, Load("w"))
    assert table.recover(spark).get("w") is None
    assert list_data_files(table.data_path) == files_before


def test_duplicate_load_is_skipped(spark, table):
    assert table.write(spark.range(2), load=Load("w", "1.a"))
    assert table.write(spark.range(2, 3), load=Load("another", "1.a"))
    assert not table.write(spark.range(2), load=Load("w", "1.a"))
    assert collect_sorted_values(table.read(spark)) == [0, 1, 2]


@pytest.mark.parametrize("partition_by", [(), ("part",)])
@pytest.mark.parametrize("renames", [0, 1, 3])
def test_retry_after_interrupted_commit_writes_rows_exactly_once(
    spark, table, partition_by, renames
):
    table = replace(table, partition_by=partition_by)
    df = spark.range(0, 40, numPartitions=4).withColumn("part", col("id") % 4)
    table.write(df.filter("id < 2"), load=Load("w", "1"))
    with fail_renames_after(renames), pytest.raises(OSError):
        table.write(df.filter("id >= 2"), load=Load("w", "2"))
    table.write(df.filter("id >= 2"), load=Load("w", "2"))
    assert collect_sorted_values(table.read(spark)) == list(range(40))


def test_recovery_does_not_restore_interrupted_load_after_overwrite(spark, table):
    with fail_renames_after(1), pytest.raises(OSError):
        table.write(spark.range(0, 40, numPartitions=4), load=Load("w"))
    table.write(spark.range(100, 101), "overwrite")
    table.recover(spark)
    assert collect_sorted_values(table.read(spark)) == [100]


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_interrupted_rewrite_does_not_lose_data(spark, table, renames):
    def cast_id_to_string(df):
        return df.repartition(3).select(col("id").cast("string"))

    table.write(spark.range(9))
    with fail_renames_after(renames), pytest.raises(OSError):
        table.rewrite(spark, cast_id_to_string)
    table.rewrite(spark, cast_id_to_string)
    assert collect_sorted_values(table.read(spark)) == list("012345678")


def test_replace_partitions_leaves_other_partitions_unchanged(spark, table, name):
    table = replace(table, name=name, partition_by=("code",))
    table.write(spark.createDataFrame([("007", 1), ("008", 2)], "code string, n int"))
    untouched_files = list_data_files(Path(table.data_path, "code=007"))
    table.replace_partitions(
        spark.createDataFrame([("008", 3), ("009", 4)], "code string, n int")
    )
    assert list_data_files(Path(table.data_path, "code=007")) == untouched_files
    expected = [(1, "007"), (3, "008"), (4, "009")]
    assert (
        collect_sorted_rows(table.read(spark))
        == collect_sorted_rows(spark.table(str(name)))
        == expected
    )


def test_catalog_table_reflects_path_appends_and_drop_preserves_data(
    spark, table, name
):
    replace(table, name=name).write(spark.range(1))
    assert collect_sorted_values(spark.sql(f"SELECT * FROM {name}")) == [0]
    table.write(spark.range(1, 2))
    assert collect_sorted_values(spark.sql(f"SELECT * FROM {name}")) == [0, 1]
    name.drop(spark)
    table.write(spark.range(2, 3))
    assert not name.exists(spark) and collect_sorted_values(table.read(spark)) == [
        0,
        1,
        2,
    ]


def test_append_registers_only_written_partitions(spark, table, name):
    table = replace(table, partition_by=("code",))
    ddl = "n int, code string"
    replace(table, name=name).write(spark.createDataFrame([(1, "a")], ddl))
    Path(table.data_path, "code=stray").mkdir()
    edge_case_rows = [(2, "it's {a/b}\\=%"), (3, None)]
    table.write(spark.createDataFrame(edge_case_rows, ddl))
    assert collect_sorted_rows(spark.sql(f"SELECT * FROM {name}")) == [
        (1, "a"),
        *edge_case_rows,
    ]
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 3
    table.write(spark.createDataFrame([(4, "b")], ddl), "overwrite")
    assert collect_sorted_values(spark.sql(f"SHOW PARTITIONS {name}")) == ["code=b"]
    assert collect_sorted_rows(spark.sql(f"SELECT * FROM {name}")) == [(4, "b")]


@pytest.mark.parametrize("mode, count", [("append", 500), ("overwrite", 400)])
def test_partial_commit_blocks_table_and_watermark_reads(
    spark, table, name, mode, count
):
    table = replace(table, name=name)
    cursor_schema = spark.range(0).schema
    table.write(spark.range(100))
    with fail_renames_after(2), pytest.raises(OSError):
        table.write(spark.range(100, 500, numPartitions=4), mode, Load("w"))
    with pytest.raises(UnfinishedLoad):
        table.read(spark)
    for table_ref in (table, name):
        with pytest.raises(UnfinishedLoad):
            read_watermarks(spark, table_ref, cursor_schema)
    table.recover(spark)
    assert table.read(spark).count() == count and collect_sorted_values(
        read_watermarks(spark, name, cursor_schema)
    ) == [499]


@pytest.mark.parametrize("renames", [0, 2])
def test_compaction_merges_only_fragmented_partitions_and_recovers_on_retry(
    spark, table, name, renames
):
    table = replace(table, name=name, partition_by=("part",))
    df = spark.range(30).withColumn("part", concat(lit("a b:"), col("id") % 3))
    for predicate in ("id < 9 OR id % 3 = 0", "id >= 9 AND id % 3 > 0"):
        table.write(df.filter(predicate))
    untouched_file = list_data_files(table.data_path)[0]
    with fail_renames_after(renames), pytest.raises(OSError):
        compact(spark, table)
    compact(spark, table)
    compacted_files = list_data_files(table.data_path)
    assert len(compacted_files) == 3 and untouched_file in compacted_files
    assert (
        collect_sorted_rows(table.read(spark))
        == collect_sorted_rows(spark.table(str(name)))
        == collect_sorted_rows(df)
    )
    assert (
        compact(spark, table) == 0
        and list_data_files(table.data_path) == compacted_files
    )


def test_compaction_respects_target_file_size(spark, table):
    df = spark.range(0, 40_000, numPartitions=16).select(xxhash64("id").alias("id"))
    table.write(df)
    assert compact(spark, table, target_bytes=100_000) == 1
    sizes = [file.stat().st_size for file in list_data_files(table.data_path)]
    assert len(sizes) == 4 and max(sizes) < 100_000
    assert collect_sorted_values(table.read(spark)) == collect_sorted_values(df)


def test_compaction_preserves_nulls_and_duplicates_in_paths_with_special_characters(
    spark, table
):
    table = replace(table, location=f"{table.location} 1+1", partition_by=("part", "n"))
    partition_values = [None, "a b", "a+b", "a%20b", "a/b", "100%", "x=y"]
    rows = [(None, part, n) for part in partition_values for n in (1, None)]
    df = spark.createDataFrame(rows, "id int, part string, n int")
    for _ in range(2):
        table.write(df)
    assert compact(spark, table) == len(list_data_files(table.data_path)) == len(rows)
    assert collect_sorted_rows(table.read(spark)) == collect_sorted_rows(df.union(df))


def test_compaction_reuses_file_counts_across_passes_and_prunes_partitions(
    spark, table, monkeypatch
):
    table = replace(table, partition_by=("part",))
    for start in (0, 1):
        table.write(spark.range(start, 4).withColumn("part", col("id")))
    # Deliberately corrupt this partition so the test fails if it is read.
    list_data_files(table.data_path)[0].write_text("not parquet")
    counts_df = checkpoint_dataframe(file_counts(spark, table))
    monkeypatch.setattr("quayload.sinks.compaction.PARTITIONS_PER_PASS", 2)
    monkeypatch.delattr("quayload.sinks.compaction.file_counts")
    assert (
        compact(spark, table, counts=counts_df) == 3
        and len(list_data_files(table.data_path)) == 4
    )
    assert collect_sorted_values(table.read(spark).filter("part > 0")) == [
        1,
        1,
        2,
        2,
        3,
        3,
    ]


def test_writes_each_array_to_child_table_idempotently(spark, table, name):
    port_ddl = "struct<Name string, fees array<int>>"
    ddl = f"Id int, leg struct<ports array<{port_ddl}>>, tags array<string>"
    rows = [(1, ([("Oslo", [7, 8]), None],), ["x"]), (2, None, [])]
    table = replace(table, name=name)
    for _ in range(2):
        write_parent_and_children(
            spark.createDataFrame(rows, ddl), ["Id"], table, "monday"
        )
    ports_table = child_table(table, "leg_ports")
    tags_table = child_table(table, "tags")
    fees_df = child_table(ports_table, "fees").name.read(spark)
    assert collect_sorted_rows(table.read(spark)) == [
        (1,),
        (2,),
    ] and collect_sorted_rows(tags_table.read(spark)) == [(1, 1, "x")]
    assert collect_sorted_rows(ports_table.read(spark)) == [
        (1, 1, "Oslo"),
        (1, 2, None),
    ]
    assert fees_df.columns == ["id", "leg_ports_no", "fees_no", "fees_value"]
    assert collect_sorted_rows(fees_df) == [(1, 1, 1, 7), (1, 1, 2, 8)]


def test_unrelated_catalog_table_is_not_replaced_or_dropped(spark, table, name):
    name.create_database(spark)
    spark.range(1).write.saveAsTable(str(name))
    with pytest.raises(UnsafeWrite):
        replace(table, name=name).write(spark.range(5))
    with pytest.raises(UnsafeWrite):
        name.drop(spark)
    assert name.read(spark).count() == 1 and not table.exists(spark)


def test_appends_to_externally_written_table(spark, table):
    spark.range(1).write.parquet(table.data_path)
    table.write(spark.range(1, 2))
    assert collect_sorted_values(table.read(spark)) == [0, 1]


def test_exists_raises_for_unreadable_table(spark, table):
    Path(table.data_path).mkdir(parents=True)
    assert not table.exists(spark)
    # Deliberately write a corrupt Parquet file.
    Path(table.data_path, "part-0.parquet").write_text("not parquet")
    with pytest.raises(SPARK_EXCEPTIONS):
        table.exists(spark)


def test_delta_table_is_not_overwritten_as_plain_files(spark, table):
    spark.range(1).write.parquet(table.data_path)
    Path(table.data_path, "_delta_log").mkdir()
    with pytest.raises(UnsafeWrite, match="delta"):
        table.write(spark.range(1), "overwrite")


def test_rejects_write_to_streaming_file_sink_directory(spark, table, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "source"))
    stream_df = spark.readStream.schema("id bigint").parquet(str(tmp_path / "source"))
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(
        table.data_path, checkpointLocation=table.checkpoint_path
    ).awaitTermination()
    with pytest.raises(UnsafeWrite):
        table.write(spark.range(1))
