"""Running minimum and maximum over ordered groups, designed for skewed keys.

A window partitioned by key sends all rows for that key to one task. To avoid this, each group is
split into ordered blocks: one window runs within each block, and a second window over the per-block
aggregates propagates the result across blocks. A hot key can therefore use one task per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, greatest, least, struct


def with_preceding_max(
    df: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Column,
    block: Column,
) -> DataFrame:
    """Add a column with the maximum non-null value over preceding rows with the same keys.

    The result is null if there is no such value. Keys are compared with null-safe equality.
    ``block`` must be non-null and non-decreasing with respect to ``order``.
    """
    return _with_running_aggregate(
        df, name, value, keys, order, block, asc, F.max, greatest
    )


def with_following_min(
    df: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Column,
    block: Column,
) -> DataFrame:
    """Add a column with the minimum non-null value over following rows with the same keys.

    See `with_preceding_max` for null handling and the requirements on ``block``.
    """
    return _with_running_aggregate(
        df, name, value, keys, order, block, desc, F.min, least
    )


def _with_running_aggregate(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Column,
    block: Column,
    sort_fn: Callable[[Column], Column],
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    # Structs with null fields compare equal, so the window and the join can share one shuffle.
    block_key = struct(struct(*keys).alias("keys"), block.alias("block"))
    keyed_df = df.withColumns({"_place": block_key, "_value": value})
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    within_block = preceding.partitionBy("_place").orderBy(sort_fn(order))
    across_blocks = preceding.partitionBy("_place.keys").orderBy(
        sort_fn(col("_place.block"))
    )

    agg_expr = agg_fn(col("_value"))
    prior_blocks_df = (
        keyed_df.groupBy("_place")
        .agg(agg_expr.alias("_value"))
        .select("_place", agg_expr.over(across_blocks).alias("_carried"))
        .filter(col("_carried").isNotNull())
    )
    return (
        keyed_df.withColumn("_within", agg_expr.over(within_block))
        .join(prior_blocks_df, "_place", "left")
        .withColumn(name, combine_fn(col("_within"), col("_carried")))
        .drop("_place", "_value", "_within", "_carried")
    )
