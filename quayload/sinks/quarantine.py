"""Load the lines of delimited files that match their schema, and quarantine the rest."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quayload.operators.columns import clean_columns
from quayload.operators.lines import check_lines
from quayload.session import run_in_parallel
from quayload.sinks.staging import Load
from quayload.sinks.table import Table


def write_or_quarantine(
    files_df: DataFrame,
    schema: StructType,
    table: Table,
    quarantine: Table,
    run_id: str,
    delimiter: str = ",",
) -> None:
    """Append each non-blank line of headerless files to either ``table`` or ``quarantine``.

    The quarantine columns are ``file_id``, ``line_no``, ``reason``, ``bad_column`` and
    ``raw_line``. Each write reparses the files without caching, so the input can be of any size.
    Retrying a failed run with the same ``run_id`` completes whichever write did not commit.
    """
    validated_df = check_lines(
        files_df.select("file_id", "file_content"), schema, delimiter
    )
    is_valid = col("reason").isNull()
    load = Load("quarantine", run_id)
    valid_df = clean_columns(validated_df.filter(is_valid).select("record.*"))
    invalid_df = validated_df.filter(~is_valid).select(
        "file_id", "line_no", "reason", "bad_column", "raw_line"
    )
    writes = [
        partial(table.write, valid_df, load=load),
        partial(quarantine.write, invalid_df, load=load),
    ]
    run_in_parallel(files_df.sparkSession, writes)
