"""Parse lines and fields of delimited text in the CSV dialect used by file loads.

Each line is one record. Fields may be enclosed in double quotes, embedded quotes are escaped by
doubling, and backslashes are literal.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_csv,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from quayload.functions.evaluation import bind_once
from quayload.functions.times import STRICT_DATE_OPTIONS

CSV_DIALECT = {"escape": '"', **STRICT_DATE_OPTIONS}
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def split_lines(text: Column) -> Column:
    """Split text on LF, CRLF or a lone CR."""
    return split(text, r"\r\n?|\n")


def is_filled(line: Column) -> Column:
    """Check whether a line contains anything other than spaces and tabs."""
    return line.rlike(r"[^ \t]")


def split_on_delimiter(line: Column, delimiter: str) -> Column:
    """Split a line on every delimiter, even within quotes."""
    return split(line, re.escape(delimiter))


def split_raw_fields(line: Column, delimiter: str) -> Column:
    """Split a line into raw fields, preserving enclosing quotes."""
    separator = re.escape(delimiter)
    # Possessive quantifiers keep Java's matcher from recursing on very long fields.
    field_pattern = rf'("(?:[^"]++|"")*+"|(?s:.*?)){separator}'
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(delimiter)), lit(field_pattern)
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(
        split_on_delimiter(line, delimiter)
    )


def is_empty(field: Column) -> Column:
    """Check whether a raw field is an empty string, quoted or not."""
    return field.isin("", '""')


def field_text(field: Column) -> Column:
    """Unquote and unescape a raw field; null if it is empty."""
    inner = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    text = when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
    return when(~is_empty(field), text)


def parse_line(line: Column, schema: StructType, delimiter: str) -> Column:
    """Parse a line into a struct by position. Empty, missing and invalid fields become null."""
    float_types = float_fields(schema)

    def parse_floats(record: Column) -> Column:
        values = {field.name: record[field.name] for field in schema}
        values |= {
            name: parse_float(values[name], data_type)
            for name, data_type in float_types.items()
        }
        return struct(*[value.alias(name) for name, value in values.items()])

    record = from_csv(
        line, floats_as_text(schema).toDDL(), {**CSV_DIALECT, "sep": delimiter}
    )
    return bind_once(record, parse_floats) if float_types else record


def float_fields(schema: StructType) -> dict[str, DataType]:
    """Return the floating-point fields. Spark parses these as Java literals, so ``3d`` is 3.0."""
    float_types = (DoubleType, FloatType)
    return {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, float_types)
    }


def floats_as_text(schema: StructType) -> StructType:
    """Return the schema with its `float_fields` as strings, to be parsed by `parse_float`."""
    string_fields = {
        name: StructField(name, StringType()) for name in float_fields(schema)
    }
    return StructType([string_fields.get(field.name, field) for field in schema])


def parse_float(text: Column, data_type: DataType) -> Column:
    """Parse a decimal number, NaN or infinity; null for any other text."""
    return when(
        text.rlike(rf"\A *(?:{NUMBER_PATTERN}|NaN|-?Inf(?:inity)?) *\z"),
        text.cast(data_type),
    )
