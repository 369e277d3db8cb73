"""Process delimited files whose headers differ from file to file.

Input is one row per file with its text in ``file_content``. A file's header is its first
non-blank line, and files with the same header share a layout. Any number of layouts can be
processed in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bit_and,
    bool_or,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from quayload.functions.delimited import (
    NUMBER_PATTERN,
    field_text,
    is_filled,
    split_lines,
    parse_line,
    split_raw_fields,
    split_on_delimiter,
)
from quayload.functions.names import clean_name, clean_name_values
from quayload.operators.lines import file_columns, explode_lines

_FIRST_NON_BLANK_LINE = r"(?:\A|[\r\n])([ \t]*+[^ \t\r\n][^\r\n]*+)"
_INTEGER = r"\A[+-]?[0-9]+\z"
_NUMBER = rf"\A{NUMBER_PATTERN}\z"
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Candidate types for inference, narrowest first, each with its flag in the compatible-type bitmask.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8, "boolean": 16}


def audit_headers(files_df: DataFrame, delimiter: str) -> DataFrame:
    """Return one row per layout and header field, with the column name that a load would use.

    ``verdict`` is 'empty' or 'collides' if a load would reject that name, otherwise 'ok'.
    """
    layouts_df = (
        files_df.groupBy(_header_line().alias("header_line"))
        .agg(count("*").alias("file_count"))
        .filter(col("header_line") != "")
        .withColumn("raw_names", split_on_delimiter(col("header_line"), delimiter))
        .withColumn("clean_names", transform("raw_names", clean_name_values))
    )
    name = get("clean_names", "position")
    name_count = size(F.filter("clean_names", lambda other: other == name))
    return layouts_df.select(
        "*", posexplode("raw_names").alias("position", "raw_name")
    ).select(
        "header_line",
        (col("position") + 1).alias("field_no"),
        "raw_name",
        name.alias("clean_name"),
        when(name == "", "empty")
        .when(name_count > 1, "collides")
        .otherwise("ok")
        .alias("verdict"),
        "file_count",
    )


def infer_field_types(files_df: DataFrame, delimiter: str) -> DataFrame:
    """Infer the narrowest compatible ``data_type``, returning one row per layout and header field.

    Each value maps to a bitmask of compatible types, and the masks are ANDed before the shuffle.
    Empty and missing values match any type; a field with no values defaults to string.
    """
    values_df = _lines_with_header(
        files_df.select("file_content"), _header_line()
    ).select(
        col("_header").alias("header_line"),
        (col("_line_index") == 0).alias("is_name"),
        posexplode(split_raw_fields(col("_line"), delimiter)).alias(
            "position", "field"
        ),
    )
    values_df = values_df.withColumn(
        "text", when(~col("is_name"), field_text(col("field")))
    )
    fields_df = values_df.groupBy(
        "header_line", (col("position") + 1).alias("field_no")
    ).agg(
        bit_and(_compatible_type_mask(col("text"))).alias("fits"),
        bool_or("is_name").alias("is_named"),
    )
    candidates = [
        when(col("fits").bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()
    ]
    narrowest = coalesce(*candidates, lit("string"))
    return fields_df.filter("is_named").select(
        "header_line", "field_no", narrowest.alias("data_type")
    )


def align_by_header(
    files_df: DataFrame, schema: StructType, delimiter: str
) -> DataFrame:
    """Parse each data line, matching fields to the schema by cleaned name rather than position.

    For duplicate names, the leftmost field is used. A column is null if the file lacks it or the
    value is empty, missing or of the wrong type. Positions are resolved once per file.
    """
    header_names = transform(
        split_raw_fields(_header_line(), delimiter), clean_name_values
    )
    target_names = lit([clean_name(name) for name in schema.names])
    positions = transform(
        target_names, lambda name: (array_position(header_names, name) - 1).cast("int")
    )
    lines_df = _lines_with_header(files_df, positions).filter(col("_line_index") > 0)
    lines_df = lines_df.withColumn("_fields", split_raw_fields(col("_line"), delimiter))
    aligned_fields = transform("_header", lambda position: get("_fields", position))
    record = parse_line(
        array_join(aligned_fields, delimiter, null_replacement=""), schema, delimiter
    )
    return lines_df.select(*file_columns(files_df), inline(array(record)))


def _header_line() -> Column:
    return regexp_extract("file_content", _FIRST_NON_BLANK_LINE, 1)


def _lines_with_header(files_df: DataFrame, header: Column) -> DataFrame:
    """Explode non-blank lines (header at index 0), attaching ``header`` evaluated once per file."""
    non_blank_lines = F.filter(split_lines(col("file_content")), is_filled)
    return explode_lines(
        files_df.withColumn("_header", header), non_blank_lines, "_line_index", "_line"
    )


def _compatible_type_mask(text: Column) -> Column:
    bits = _TYPE_BITS
    integer_mask = (
        when(
            text.try_cast("int").isNotNull(),
            bits["int"] | bits["bigint"] | bits["double"],
        )
        .when(text.try_cast("bigint").isNotNull(), bits["bigint"] | bits["double"])
        .otherwise(bits["double"])
    )
    return (
        when(text.rlike(_INTEGER), integer_mask)
        .when(text.rlike(_NUMBER), bits["double"])
        .when(text.rlike(_DATE) & text.try_cast("date").isNotNull(), bits["date"])
        .when(lower(text).isin("true", "false"), bits["boolean"])
        .when(text.isNotNull(), 0)
    )
