"""Operators for versioned records: deduplication, version history and snapshot comparison."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    equal_null,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from quayload.functions.names import column


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` value. Nulls rank lowest.

    Partial aggregation means that a hot key shuffles only one row per task.

    Args:
        count_as: Name of an optional output column holding the number of input rows per key.
    """
    col_names = df.columns
    sort_key = struct(
        *[column(col) if isinstance(col, str) else col for col in order_by]
    )
    values = struct(*[column(name) for name in col_names if name not in keys])
    latest = max_by(values, sort_key).alias("_latest")
    exprs = {
        name: column(name) if name in keys else F.col("_latest")[name]
        for name in col_names
    }
    if count_as:
        exprs[count_as] = F.col("_count")
    latest_df = df.groupBy(*map(column, keys)).agg(latest, count("*").alias("_count"))
    return latest_df.select([expr.alias(name) for name, expr in exprs.items()])


def semi_join_on_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``df`` with a matching key in ``other_df``, using null-safe equality."""
    return _filter_by_keys(df, other_df, keys, "left_semi")


def anti_join_on_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``df`` with no matching key in ``other_df``, using null-safe equality."""
    return _filter_by_keys(df, other_df, keys, "left_anti")


def build_version_history(df: DataFrame, keys: Sequence[str], cursor: str) -> DataFrame:
    """Add ``version_no``, ``valid_from``, ``valid_to`` and ``is_current`` to appended versions.

    An incremental load of a keyed table adds at most one version per key, so the size of each
    window partition is bounded by the number of loads.
    """
    window = Window.partitionBy(*map(column, keys)).orderBy(column(cursor))
    valid_to = lead(column(cursor)).over(window)
    return df.withColumns(
        {
            "version_no": row_number().over(window),
            "valid_from": column(cursor),
            "valid_to": valid_to,
            "is_current": valid_to.isNull(),
        }
    )


def compare_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key that differs between two snapshots. Keys must be unique in each.

    The output contains the key columns, ``change_type`` ('insert', 'update' or 'delete'), a
    ``changed_columns`` array for updates, and both rows as the structs ``old`` and ``new``.
    Comparisons are null-safe.
    """
    col_names = old_df.columns
    key = struct(*map(column, keys)).alias("key")
    row = struct(*map(column, col_names))
    joined_df = old_df.select(key, row.alias("old")).join(
        new_df.select(key, row.alias("new")), "key", "full"
    )

    before, after = F.col("old"), F.col("new")
    diff_exprs = [
        when(~before[name].eqNullSafe(after[name]), name) for name in col_names
    ]
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .when(coalesce(*diff_exprs).isNotNull(), "update")
    )
    changed_columns = when(change_type == "update", array_compact(array(*diff_exprs)))
    return joined_df.filter(change_type.isNotNull()).select(
        "key.*",
        change_type.alias("change_type"),
        changed_columns.alias("changed_columns"),
        "old",
        "new",
    )


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {name: f"_other_key_{index}" for index, name in enumerate(keys)}
    other_keys_df = other_df.select(
        [column(name).alias(alias) for name, alias in aliases.items()]
    )
    # A null-safe join forces a shuffle even if the data is already partitioned by the join keys.
    needs_null_safe = _has_nullable_keys(df, keys) and _has_nullable_keys(
        other_df, keys
    )
    equal_fn = equal_null if needs_null_safe else operator.eq
    join_conditions = [
        equal_fn(column(name), F.col(alias)) for name, alias in aliases.items()
    ]
    return df.join(other_keys_df, join_conditions, how)


def _has_nullable_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    return any(field.nullable for field in df.select(*map(column, keys)).schema)
