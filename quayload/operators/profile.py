"""Single-pass data profiling with mergeable sketches. Only the sketches are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from quayload.functions.names import column

# 2**14 registers estimate a distinct count with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A quantile sketch of this size has a normalized rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 8192


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count per scalar column."""
    nested_types = (ArrayType, MapType, StructType, VariantType)
    names = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, nested_types)
    ]
    profiles = array(*[_profile_column(name) for name in names])
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))


def quantile_bounds(value: Column, num_buckets: int) -> Column:
    """Aggregate an integer column into equal-frequency bucket bounds, or null if it has no values.

    ``percentile_approx`` would convert the values to doubles and lose precision on large IDs. The
    KLL sketch preserves them exactly. A frequent value can appear as several bounds.
    """
    sketch = kll_sketch_agg_bigint(value.cast("bigint"), QUANTILE_SKETCH_SIZE)
    ranks = lit([i / num_buckets for i in range(1, num_buckets)])
    return when(count(value) > 0, kll_sketch_get_quantile_bigint(sketch, ranks))


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return each column's name, type, ``row_count`` and non-null count (``filled_rows``)."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(column(name)).alias("filled_rows"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("lines")).select(inline("lines"))


def compute_split_bounds(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Return `quantile_bounds` as rows of ``bound_no``, ``upper_<key>`` and a ``keyed_rows`` count."""
    value = column(key)
    summary_df = df.agg(
        quantile_bounds(value, num_buckets).alias("bounds"),
        count(value).alias("keyed_rows"),
    )
    bounds_df = summary_df.select(
        posexplode("bounds").alias("bound_no", f"upper_{key}"), "keyed_rows"
    )
    return bounds_df.withColumn("bound_no", col("bound_no") + 1)


def _profile_column(name: str) -> Column:
    value = column(name)
    # Hash the values first, because the HLL sketch supports few types and ignores empty strings.
    value_hash = when(value.isNotNull(), xxhash64(value))
    distinct_estimate = hll_sketch_estimate(
        hll_sketch_agg(value_hash, DISTINCT_SKETCH_BITS)
    )
    return struct(
        lit(name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_count"),
        distinct_estimate.alias("distinct_estimate"),
    )
