"""Compact the small files created by frequent appends, without changing the table's rows."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    substring_index,
)

from quayload.errors import UnsafeWrite
from quayload.sinks.table import Table
from quayload.sources.listing import path_relative_to, percent_decode
from quayload.storage import Storage

TARGET_FILE_BYTES = 128 << 20
PARTITIONS_PER_PASS = 1000


def file_counts(spark: SparkSession, table: Table) -> DataFrame:
    """Return ``files`` and ``bytes`` totals per partition ``folder``, without opening any file."""
    files_df = spark.read.load(table.data_path, "binaryFile", recursiveFileLookup=True)
    by_partition = files_df.groupBy(_file_partition_dir(spark, table).alias("folder"))
    return by_partition.agg(count("*").alias("files"), F.sum("length").alias("bytes"))


def compact(
    spark: SparkSession,
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    counts: DataFrame | None = None,
) -> int:
    """Rewrite partitions with at least twice their target file count; return the number rewritten.

    Other partitions are untouched. Each pass uses `Table.replace_partitions`, so an interrupted
    compaction can be rerun without losing or duplicating rows.

    Args:
        counts: A checkpointed `file_counts` result for the table, if available. Avoids listing
            the files again.
    """
    table.recover(spark)
    layout = table.layout(spark)
    if layout is None or not layout.is_plain_files:
        raise UnsafeWrite(f"{table.location} holds no table of plain files to compact")
    table = replace(table, format=layout.format, partition_by=layout.partition_by)
    target_file_count = ceil(col("bytes") / target_bytes)
    needs_compaction = (target_file_count > 0) & (col("files") >= 2 * target_file_count)
    compacted_count, is_pending = 0, lit(True)
    while True:
        stats_df = file_counts(spark, table) if counts is None else counts
        pending_df = stats_df.filter(needs_compaction & is_pending).withColumn(
            "needed", target_file_count
        )
        if partitions := pending_df.orderBy("folder").take(PARTITIONS_PER_PASS):
            table.replace_partitions(
                _repartition_for_compaction(spark, table, partitions), arranged=True
            )
        compacted_count += len(partitions)
        if len(partitions) < PARTITIONS_PER_PASS:
            return compacted_count
        is_pending = col("folder") > partitions[-1].folder


def _repartition_for_compaction(
    spark: SparkSession, table: Table, partitions: Sequence[Row]
) -> DataFrame:
    """Read the given partitions and repartition them into one task per output file."""
    *offsets, task_count = accumulate((row.needed for row in partitions), initial=0)
    task_ranges = {
        row.folder: [offset, row.needed]
        for row, offset in zip(partitions, offsets, strict=True)
    }
    partition_dir = _row_partition_dir(table)
    task_range = from_json(lit(json.dumps(task_ranges)), "map<string,array<int>>")[
        partition_dir
    ]
    task_id = (task_range[0] + monotonically_increasing_id() % task_range[1]).cast(
        "int"
    )
    df = table.read(spark).filter(partition_dir.isin(list(task_ranges)))
    assigned_df = df.select(struct("*").alias("row"), task_id.alias("task"))
    return assigned_df.repartitionById(task_count, "task").select("row.*")


def _file_partition_dir(spark: SparkSession, table: Table) -> Column:
    root = Storage(spark).qualify(table.data_path)
    path = path_relative_to(root, percent_decode(col("_metadata.file_path")))
    return regexp_extract(path, "(?s).*/", 0)


def _row_partition_dir(table: Table) -> Column:
    """Like `_file_partition_dir`, but for table rows, with one directory level per partition column.

    Spark evaluates this for every row, so the path is truncated before it is decoded.
    """
    if not table.partition_by:
        return lit("")
    depth = len(table.partition_by)
    path = substring_index("_metadata.file_path", "/", -depth - 1)
    return concat(percent_decode(substring_index(path, "/", depth)), lit("/"))
