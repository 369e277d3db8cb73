from __future__ import annotations

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import struct
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from quayload import BadColumnNames, flatten
from quayload.operators.flatten import flat_row_count
from tests.support import (
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    collect_sorted_values,
)


def struct_of(types):
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in zip("abc", types, strict=False)
        ]
    )


def struct_types(field_types):
    return st.lists(field_types, min_size=1, max_size=3).map(struct_of)


DATA_TYPES = st.recursive(
    st.just(IntegerType()),
    lambda inner: inner.map(ArrayType) | struct_types(inner),
    max_leaves=4,
)


def values(data_type):
    if isinstance(data_type, ArrayType):
        return st.none() | st.lists(values(data_type.elementType), max_size=2)
    if isinstance(data_type, StructType):
        return st.none() | st.tuples(*[values(field.dataType) for field in data_type])
    return st.none() | st.integers(0, 9)


def brute_force_flatten(value, data_type, path=()) -> list[dict]:
    if isinstance(data_type, ArrayType):
        items = value or [None]
        return [
            row
            for item in items
            for row in brute_force_flatten(item, data_type.elementType, path)
        ]
    if isinstance(data_type, StructType):
        field_rows = [
            brute_force_flatten(
                value and value[index], field.dataType, (*path, field.name)
            )
            for index, field in enumerate(data_type)
        ]
        return [
            {k: v for row in rows for k, v in row.items()}
            for rows in product(*field_rows)
        ]
    return [{"_".join(path): value}]


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(data=st.data(), schema=struct_types(DATA_TYPES))
def test_flatten_matches_brute_force_and_predicted_row_count(spark, data, schema):
    rows = data.draw(st.lists(values(schema).filter(bool), min_size=1, max_size=4))
    nested_df = spark.createDataFrame(rows, schema)
    flat_df = flatten(nested_df)
    expected = [
        flat_row for row in rows for flat_row in brute_force_flatten(row, schema)
    ]
    assert set(flat_df.columns) == set(expected[0])
    assert collect_sorted_rows(flat_df) == sort_rows(
        tuple(row[name] for name in flat_df.columns) for row in expected
    )
    assert sum(
        collect_sorted_values(nested_df.select(flat_row_count(struct("*"), schema)))
    ) == len(expected)


def test_columns_are_ordered_by_nesting_depth(spark):
    nested_df = spark.sql(
        "SELECT struct(struct(1 AS y) AS x, 2 AS z) AS a, 3 AS b, array(4) AS c"
    )
    assert flatten(nested_df).columns == ["b", "c", "a_z", "a_x_y"]


def test_sibling_arrays_produce_cartesian_product_and_empty_arrays_preserve_rows(spark):
    nested_df = spark.createDataFrame(
        [([1, 2], [3, 4, 5]), ([], [6])], "a array<int>, b array<int>"
    )
    assert collect_sorted_rows(flatten(nested_df)) == [
        *product([1, 2], [3, 4, 5]),
        (None, 6),
    ]


def test_maps_and_excluded_paths_are_not_flattened(spark):
    nested_df = spark.sql(
        "SELECT map('k', array(1, 2)) AS m, array(struct(array(1, 2) AS Tags, 3 AS n)) AS items"
    )
    flat_df = flatten(nested_df, exclude=["items.tags"])
    assert flat_df.columns == ["m", "items_Tags", "items_n"]
    assert collect_sorted_rows(flat_df) == [([("k", [1, 2])], [1, 2], 3)]


def test_supports_dots_spaces_and_backticks_in_column_names(spark):
    nested_df = spark.sql("SELECT array(named_struct('c.d', 1, 'e `f`', 2)) AS `a.b`")
    flat_df = flatten(nested_df)
    assert (flat_df.columns, collect_sorted_rows(flat_df)) == (
        ["a.b_c.d", "a.b_e `f`"],
        [(1, 2)],
    )
    assert flatten(flat_df).columns == flat_df.columns


def test_rejects_column_name_collision(spark):
    with pytest.raises(BadColumnNames, match="'A_B' and 'a.b'"):
        flatten(spark.sql("SELECT struct(1 AS b) AS a, 2 AS A_B"))


def test_flatten_avoids_shuffle_and_allows_nested_column_pruning(spark, tmp_path):
    path = str(tmp_path / "nested")
    spark.sql(
        "SELECT struct(1 AS used, 2 AS unused) AS s, array(1) AS a"
    ).write.parquet(path)
    plan = get_physical_plan(flatten(spark.read.parquet(path)).select("s_used", "a"))
    assert "Exchange" not in plan and "unused" not in plan
