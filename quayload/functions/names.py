"""Normalize raw column names into table column names."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, regexp_replace, translate

from quayload.errors import BadColumnNames

# Removed from lowercased names: everything except letters, digits, underscores and whitespace.
_INVALID_CHARS_PATTERN = r"[^a-z0-9_\s]"
# Java's \s needs a flag for Unicode whitespace, and still misses four characters Python's matches.
_INVALID_CHARS_JAVA_PATTERN = rf"(?U)(?![\x1c-\x1f]){_INVALID_CHARS_PATTERN}"


def clean_name(name: str) -> str:
    """Lowercase a name, replace spaces with underscores and remove special characters.

    Special characters are removed rather than replaced: ``Ship-Mode`` becomes ``shipmode`` and
    ``Total ($)`` becomes ``total_``.
    """
    return re.sub(_INVALID_CHARS_PATTERN, "", name.lower().replace(" ", "_"))


def clean_name_values(names: Column) -> Column:
    """Apply the `clean_name` rules to a column of names, such as the headers of many files."""
    return regexp_replace(
        translate(lower(names), " ", "_"), _INVALID_CHARS_JAVA_PATTERN, ""
    )


def quote(name: str) -> str:
    """Quote a name as a SQL identifier. It may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its literal name; dots do not access struct fields."""
    return col(quote(name))


def validate_column_names(names: Sequence[str], source_names: Sequence[str]) -> None:
    """Raise `BadColumnNames` for empty or duplicate names (case-insensitive, as in Spark)."""
    source_by_name: dict[str, str] = {}
    for name, source_name in zip(names, source_names, strict=True):
        if not name:
            raise BadColumnNames(f"column {source_name!r} would have an empty name")
        if name.lower() in source_by_name:
            other_source = source_by_name[name.lower()]
            raise BadColumnNames(
                f"columns {other_source!r} and {source_name!r} would both be named {name!r}"
            )
        source_by_name[name.lower()] = source_name


def find_column(names: Sequence[str], target: str) -> str:
    """Resolve ``target`` by exact match, falling back to a unique match on cleaned names."""
    if target in names:
        return target
    matches = [name for name in names if clean_name(name) == clean_name(target)]
    if len(matches) != 1:
        raise BadColumnNames(
            f"{target!r} must name exactly one of the columns {list(names)}"
        )
    return matches[0]
