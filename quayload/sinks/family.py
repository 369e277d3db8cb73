"""Write nested rows as a parent table and one linked child table per array."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from quayload.operators.children import split_into_child_tables
from quayload.session import cached, run_in_parallel
from quayload.sinks.staging import Load
from quayload.sinks.table import Table
from quayload.storage import join_path


def child_table(parent: Table, *array_names: str) -> Table:
    """Return an array's child table, ``<parent>_<array>``, stored under the parent's ``children``."""
    for array_name in array_names:
        name = parent.name and replace(
            parent.name, table=f"{parent.name.table}_{array_name}"
        )
        parent = Table(
            join_path(parent.location, "children", array_name), name, parent.format
        )
    return parent


def write_parent_and_children(
    df: DataFrame, keys: Sequence[str], parent: Table, load_id: str
) -> None:
    """Append each output of `split_into_child_tables` to its table, computing the input once.

    Nothing is written unless validation passes for every table. After a failure, retry with the
    same ``load_id``: tables that have already committed the load skip it.
    """
    load = Load("family", load_id)
    with cached(df):
        dfs_by_path = split_into_child_tables(df, keys)
        targets = [
            (child_table(parent, *path), table_df)
            for path, table_df in dfs_by_path.items()
        ]
        for table, table_df in targets:
            table.require_accepted(table_df, "append")
        writes = [
            partial(table.write, table_df, load=load) for table, table_df in targets
        ]
        run_in_parallel(df.sparkSession, writes)
