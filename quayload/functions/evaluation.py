"""Prevent the optimizer from duplicating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def pushdown_barrier(value: Column) -> Column:
    """Wrap a new column's expression to block predicate pushdown through it.

    Spark pushes a filter through a projection by inlining the projected expression, which would
    parse the same text once per reference. Filters on a generator's output are not pushed down.
    """
    return explode(array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
