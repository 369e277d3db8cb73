"""Test the query plan properties that determine whether a load scales to large inputs."""

from __future__ import annotations

from collections import Counter
from contextlib import ExitStack
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, count, lit, shiftright, spark_partition_id
from pyspark.sql.types import DataType

from quayload import FileSource, Table
from quayload.operators.headers import align_by_header, infer_field_types
from quayload.operators.lines import parse_lines
from quayload.operators.messages import decode_messages
from quayload.operators.running import with_preceding_max
from quayload.operators.versions import get_latest_per_key
from quayload.plans.parts import RowTransform
from quayload.session import get_parallelism, default_settings, get_shared_scratch_dir
from quayload.sinks.compaction import compact
from quayload.sinks.keyed import filter_new_rows
from quayload.sources.files import read_deliveries
from quayload.sources.listing import list_files
from quayload.sources.topics import SavedTopics
from tests.support import (
    list_data_files,
    get_physical_plan,
    make_kafka_record,
    collect_sorted_rows,
    create_kafka_df,
    collect_sorted_values,
    write_files,
)

RECURSIVE_READERS = {
    "csv": lambda spark, input_dir: FileSource(
        input_dir, "csv", DataType.fromDDL("n int")
    ).read(spark),
    "json": lambda spark, input_dir: FileSource(
        input_dir, "json", DataType.fromDDL("n int")
    ).read(spark),
    "names": lambda spark, input_dir: FileSource(input_dir, "text").files(spark),
    "deliveries": read_deliveries,
    "listing": list_files,
}


@pytest.mark.parametrize("multi_line", [True, False])
def test_file_ingestion_avoids_shuffles_and_python_udfs(spark, tmp_path, multi_line):
    schema = DataType.fromDDL("s struct<a array<int>>, b array<int>")
    input_dir = write_files(tmp_path, {"a.json": "{}"})
    source = FileSource(input_dir, "json", schema, {"multiLine": multi_line})
    plan = get_physical_plan(
        RowTransform("auto", mapping={"A": "s.a"}).apply(source.read(spark))
    )
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("reader", RECURSIVE_READERS)
def test_recursive_listing_uses_one_task_per_core_not_per_directory(
    spark, tmp_path, reader
):
    input_dir = write_files(
        tmp_path, {f"day=1/batch_{n}/data": "{}" for n in range(100)}
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", input_dir)
    try:
        df = RECURSIVE_READERS[reader](spark, input_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert df.count() == 100
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(input_dir))
    stages = [tracker.getStageInfo(max(job.stageIds)) for job in jobs]
    assert max(stage.numTasks for stage in stages) == get_parallelism(spark)


def test_decoding_pushes_down_topic_filter_and_prunes_columns(spark, tmp_path):
    create_kafka_df(spark, [make_kafka_record({})]).write.parquet(
        str(tmp_path / "saved")
    )
    kafka_df = SavedTopics(str(tmp_path / "saved"), ("t",)).read(spark)
    plan = get_physical_plan(decode_messages(kafka_df, DataType.fromDDL("n int")))
    assert "EqualTo(topic,t)" in plan and "Exchange" not in plan
    assert "ReadSchema: struct<value:binary,topic:string,timestamp:timestamp>" in plan


def test_default_setting_persists_until_last_context_exits(spark):
    key = "spark.sql.files.openCostInBytes"
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(default_settings(spark, {key: "1k"}))
    first.close()
    assert spark.conf.get(key, None) == "1k"
    second.close()
    assert spark.conf.get(key, None) is None


def test_latest_per_key_partially_aggregates_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    _, pre_shuffle_plan = get_physical_plan(
        get_latest_per_key(df, ["key"], ["id"])
    ).split("Exchange")
    assert "partial_max_by" in pre_shuffle_plan


def test_preceding_max_distributes_skewed_key_across_tasks(spark):
    df = spark.range(4096).withColumn("key", lit("hot"))
    running_max_df = with_preceding_max(
        df,
        "before",
        col("id"),
        keys=["key"],
        order=col("id"),
        block=shiftright("id", 6),
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        counts_df = running_max_df.groupBy(spark_partition_id()).agg(
            count("before").alias("rows")
        )
        partition_sizes = collect_sorted_values(counts_df.select("rows"))
    assert sum(partition_sizes) == 4095 and max(partition_sizes) < 2048


@pytest.fixture
def uneven_files(spark, monkeypatch):
    """Yield a single-partition DataFrame with a large, a small and a null-content file."""
    monkeypatch.setattr("quayload.operators.lines.LARGE_FILE_BYTES", 100)
    large_content = "n\r\n\n" + "\n".join(map(str, range(3, 1003)))
    rows = [("large", large_content), ("small", "n\n2\n3"), ("none", None)]
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark.createDataFrame(
            rows, "file_name string, file_content string"
        ).coalesce(1)


def test_large_file_is_parsed_in_parallel_and_preserves_line_numbers(uneven_files):
    lines_df = parse_lines(uneven_files, DataType.fromDDL("n int"))
    rows = collect_sorted_rows(
        lines_df.select("file_name", "line_no", "record.n", spark_partition_id())
    )
    matched_lines = [
        (name, partition_id)
        for name, line_no, value, partition_id in rows
        if line_no == value
    ]
    assert (len(rows), len(matched_lines)) == (1004, 1002)
    partitions_per_file = Counter(name for name, _ in set(matched_lines))
    assert (
        partitions_per_file["small"] == 1 and max(Counter(matched_lines).values()) < 500
    )


def test_repartitioned_lines_of_large_file_keep_their_header(uneven_files):
    aligned_df = align_by_header(
        uneven_files, DataType.fromDDL("other int, n int"), "|"
    )
    assert collect_sorted_values(aligned_df.select("n")) == [2, 3, *range(3, 1003)]
    assert collect_sorted_rows(infer_field_types(uneven_files, "|")) == [
        ("n", 1, "int")
    ]


def test_skewed_partition_is_written_by_multiple_tasks(spark, table):
    df = spark.range(0, 40_000, numPartitions=4).withColumn("hot", col("id") > 9)
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    ):
        replace(table, partition_by=("hot",)).write(df)
    assert len(list_data_files(Path(table.data_path, "hot=true"))) > 1
    assert len(list_data_files(Path(table.data_path, "hot=false"))) == 1


def test_existing_key_lookup_scans_only_partitions_of_incoming_rows(spark, table):
    table = replace(table, partition_by=("day",))
    table.write(spark.createDataFrame([(1, 1), (2, 2)], "id int, day int"))
    # Deliberately corrupt this partition so the test fails if it is read.
    list_data_files(Path(table.data_path, "day=1"))[0].write_text("not parquet")
    incoming_df = spark.createDataFrame([(2, 2), (3, 2)], "id int, day int")
    assert collect_sorted_values(filter_new_rows(incoming_df, table, ["id"])) == [3]


def test_compaction_avoids_per_row_regex(spark, table):
    table = replace(table, partition_by=("day",))
    for _ in range(2):
        table.write(spark.createDataFrame([(1, 1)], "id int, day int"))
    with mock.patch.object(Table, "replace_partitions") as replace_partitions:
        compact(spark, table)
    assert "regexp" not in get_physical_plan(replace_partitions.call_args.args[0])


def test_scratch_dir_uses_configured_checkpoint_dir(spark):
    assert get_shared_scratch_dir(spark) == spark.conf.get("spark.checkpoint.dir")
