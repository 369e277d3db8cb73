"""Parse delimited files as numbered lines, for cases that Spark's CSV reader cannot handle.

Input is one row per file with its text in ``file_content``, as returned by `read_deliveries`. Lines
are parsed in the task that reads the file. Only large files are shuffled, to balance the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    octet_length,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import StringType, StructType

from quayload.functions.delimited import (
    is_empty,
    is_filled,
    split_lines,
    parse_line,
    split_raw_fields,
)
from quayload.functions.evaluation import pushdown_barrier
from quayload.functions.names import clean_name, column

# A single task can parse a file of this size in a few seconds.
LARGE_FILE_BYTES = 8 << 20


def file_columns(files_df: DataFrame) -> list[Column]:
    """Return the file metadata columns, which are carried over to each line."""
    return [column(name) for name in files_df.columns if name != "file_content"]


def explode_lines(
    files_df: DataFrame, lines: Column, index_col: str, line_col: str
) -> DataFrame:
    """Explode ``lines`` into one row per line, with its 0-based index and the `file_columns`.

    Lines of files larger than `LARGE_FILE_BYTES` are repartitioned across tasks. Finding those
    files costs a second scan, but avoids shuffling the lines of all other files.
    """
    columns = *file_columns(files_df), posexplode(lines).alias(index_col, line_col)
    is_large = octet_length("file_content") > LARGE_FILE_BYTES
    repartitioned_df = files_df.filter(is_large).select(*columns).repartition(index_col)
    return files_df.filter(~is_large).select(*columns).union(repartitioned_df)


def parse_lines(
    files_df: DataFrame, schema: StructType, delimiter: str = ","
) -> DataFrame:
    """Parse headerless files into one row per non-blank line.

    Adds ``line_no``, which is 1-based and counts blank lines; ``raw_line``; and ``record``, a
    struct of the values that a file load would write.
    """
    numbered_df = explode_lines(
        files_df, split_lines(col("file_content")), "line_no", "raw_line"
    )
    lines_df = numbered_df.filter(is_filled(col("raw_line")))
    record = pushdown_barrier(parse_line(col("raw_line"), schema, delimiter))
    line_no = col("line_no").cast("bigint") + 1
    return lines_df.withColumn("line_no", line_no).withColumn("record", record)


def check_lines(
    files_df: DataFrame, schema: StructType, delimiter: str = ","
) -> DataFrame:
    """Run `parse_lines` and validate each line against the schema.

    ``reason`` is 'field_count' for too few or too many fields, 'bad_value' for a non-empty field
    of the wrong type, and null for a valid line. ``bad_column`` is the cleaned name of the
    leftmost column with an invalid value.
    """
    fields = col("_fields")
    type_errors = [
        when(
            col("record")[field.name].isNull() & ~is_empty(get(fields, position)),
            clean_name(field.name),
        )
        for position, field in enumerate(schema)
        if not isinstance(field.dataType, StringType)
    ]
    field_count_matches = size(fields) == len(schema)
    bad_column = when(
        field_count_matches, coalesce(*type_errors, lit(None).cast("string"))
    )
    reason = when(~field_count_matches, "field_count").when(
        bad_column.isNotNull(), "bad_value"
    )
    return (
        parse_lines(files_df, schema, delimiter)
        .withColumn(
            "_fields", pushdown_barrier(split_raw_fields(col("raw_line"), delimiter))
        )
        .withColumns({"reason": reason, "bad_column": bad_column})
        .drop("_fields")
    )
