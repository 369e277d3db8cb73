"""Upserts, snapshot syncs and inserts by key, for formats that do not support ``MERGE``.

Tables are merge-on-read: a merge only appends, so its cost scales with the change and no existing
file is rewritten. Reads select the latest version of each key, and compaction drops the rest.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, isnull, lit, to_json

from quayload.errors import InvalidJob
from quayload.functions.names import column
from quayload.operators.columns import align_to_schema
from quayload.operators.versions import (
    compare_snapshots,
    get_latest_per_key,
    semi_join_on_keys,
    anti_join_on_keys,
)
from quayload.sinks.table import Table

# If the input spans more partitions than this, skip partition pruning and scan the whole table.
MAX_LISTED_PARTITIONS = 10_000

_MERGED_AT = "_merged_at_ns"
_IS_DELETED = "_is_deleted"


@dataclass(frozen=True)
class KeyedTable:
    """One logical row per key, stored as row versions in a plain table. Query it through `read`.

    Attributes:
        newest_by: Ordering columns; the row with the largest values is a key's latest version.
            Merge time breaks ties, and is the only ordering if no columns are given.
    """

    table: Table
    keys: Sequence[str]
    newest_by: Sequence[str] = ()

    def __post_init__(self):
        if not self.keys or not set(self.table.partition_by) <= set(self.keys):
            raise InvalidJob(
                "a keyed table needs key columns, and can be partitioned only by them"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each non-deleted key. Key filters are pushed down to the scan."""
        return self._winners(self.table.read(spark)).drop(_MERGED_AT, _IS_DELETED)

    def overwrite(self, snapshot_df: DataFrame) -> None:
        """Overwrite the table with a snapshot that has one row per key."""
        self.table.write(_with_version_columns(snapshot_df), "overwrite")

    def upsert(self, changes_df: DataFrame) -> None:
        """Merge rows by key. The latest version replaces the whole row, including with nulls.

        Merges are idempotent, and an older change never overwrites a newer one.
        """
        self.table.write(self._winners(_with_version_columns(changes_df)))

    def sync(self, snapshot_df: DataFrame, change_log: Table) -> DataFrame:
        """Sync the table to a full snapshot with one row per key, deleting keys absent from it.

        The snapshot is read once. The output of `compare_snapshots` overwrites ``change_log``, and
        is then read back, applied and returned.
        """
        if self.newest_by:
            raise InvalidJob(
                "only a table in which the later merge always wins can be synced"
            )
        spark = snapshot_df.sparkSession
        self.table.recover(spark)
        self.table.create(spark, _with_version_columns(snapshot_df).schema)
        existing_df = self.read(spark)
        diff_df = compare_snapshots(
            existing_df, align_to_schema(snapshot_df, existing_df.schema), self.keys
        )
        change_log.write(diff_df, "overwrite")
        changes_df = change_log.read(spark)

        row_images_df = changes_df.select(
            coalesce("new", "old").alias("row"), isnull("new").alias("gone")
        )
        flagged_df = row_images_df.select("row.*", col("gone").alias(_IS_DELETED))
        self.table.write(_with_version_columns(flagged_df, col(_IS_DELETED)))
        return changes_df

    def compact(self, spark: SparkSession) -> None:
        """Rewrite the table without superseded versions. The result of `read` is unchanged."""
        self.table.rewrite(spark, self._winners)

    def _winners(self, versions_df: DataFrame) -> DataFrame:
        latest_df = get_latest_per_key(
            versions_df, self.keys, [*self.newest_by, _MERGED_AT]
        )
        return latest_df.filter(~col(_IS_DELETED))


def filter_new_rows(
    df: DataFrame, table: Table, keys: Sequence[str], is_sought: Column | None = None
) -> DataFrame:
    """Return rows whose key is not in the table. A key must always map to the same partition.

    Only the key columns of the partitions present in the input are scanned. The input is evaluated
    several times, so it should be cached.

    Args:
        is_sought: A predicate on partition columns. Rows that do not match it are treated as new
            without a lookup.
    """
    spark = df.sparkSession
    table.recover(spark)
    if not table.exists(spark):
        return df
    existing_df = table.read(spark)
    lookup_df = df if is_sought is None else df.filter(is_sought)
    if table.partition_by:
        label = _partition_label(table)
        partitions_df = lookup_df.select(*map(column, table.partition_by)).distinct()
        labels = [
            value
            for (value,) in partitions_df.select(label).take(MAX_LISTED_PARTITIONS + 1)
        ]
        if len(labels) <= MAX_LISTED_PARTITIONS:
            existing_df = existing_df.filter(label.isin(labels))
    # An anti join can broadcast only its right side, so reduce that side with a semi join first.
    return anti_join_on_keys(df, semi_join_on_keys(existing_df, lookup_df, keys), keys)


def _with_version_columns(
    df: DataFrame, is_deleted: Column | bool = False
) -> DataFrame:
    return df.withColumns(
        {_MERGED_AT: lit(time.time_ns()), _IS_DELETED: lit(is_deleted)}
    )


def _partition_label(table: Table) -> Column:
    """Return a partition identifier. Spark writes empty strings and nulls to the same directory."""
    values = [
        coalesce(column(name).cast("string"), lit("")) for name in table.partition_by
    ]
    return to_json(array(*values))
