"""Load delimited files, deduplicating them by content regardless of file name."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from quayload.errors import UnsafeWrite
from quayload.functions.delimited import is_filled, split_lines
from quayload.operators.columns import clean_columns
from quayload.operators.lines import parse_lines
from quayload.session import cached
from quayload.sinks.staging import Load
from quayload.sinks.table import Table

log = logging.getLogger(__name__)

# Duplicates of a file are spread across up to this many salt buckets to avoid skew.
SALT_GROUPS = 1024
_WRITER = "ledger"


@dataclass(frozen=True)
class LedgeredTable:
    """A table paired with a ledger that has one row for every input file seen.

    The ledger columns are ``file_id``, ``arrived_at``, ``digest`` (the content hash), ``decision``
    ('loaded' or 'skipped'), ``first_file_id`` (the first file with that content), ``landed_rows``
    and ``load_id``.
    """

    table: Table
    ledger: Table
    schema: StructType
    delimiter: str = ","

    def load(self, files_df: DataFrame) -> None:
        """Deduplicate the files returned by `read_deliveries` and append the new ones.

        For each new content hash, the earliest file to arrive is loaded. Files can be resubmitted
        any number of times. The ledger is written before the data, so a failed run's files must be
        resubmitted.
        """
        spark = files_df.sparkSession
        last_load_id = self.ledger.recover(spark).get(_WRITER)
        if last_load_id and last_load_id != self.table.recover(spark).get(_WRITER):
            missing_df = self._chosen_ids(spark, last_load_id).subtract(
                files_df.select("file_id")
            )
            if not missing_df.isEmpty():
                raise UnsafeWrite(
                    f"the files of the unfinished load {last_load_id} are missing"
                )
            self._land(files_df, Load(_WRITER, last_load_id))

        load = Load(_WRITER)
        with cached(self._candidates(files_df)) as candidates_df:
            self.ledger.write(
                _mark_duplicate_files(candidates_df).withColumn(
                    "load_id", lit(load.id)
                ),
                load=load,
            )
        self._land(files_df, load)

    def _land(self, files_df: DataFrame, load: Load) -> None:
        with cached(self._chosen_ids(files_df.sparkSession, load.id)) as file_ids_df:
            # Materialize the IDs so Spark can broadcast them if they fit and not shuffle contents.
            log.info("load %s lands %d files", load.id, file_ids_df.count())
            contents_df = files_df.join(file_ids_df, "file_id", "left_semi").select(
                "file_content"
            )
            lines_df = parse_lines(contents_df, self.schema, self.delimiter)
            self.table.write(clean_columns(lines_df.select("record.*")), load=load)

    def _chosen_ids(self, spark: SparkSession, load_id: str) -> DataFrame:
        is_selected = (col("load_id") == load_id) & (col("decision") == "loaded")
        return self.ledger.read(spark).filter(is_selected).select("file_id")

    def _candidates(self, files_df: DataFrame) -> DataFrame:
        """Return files not yet in the ledger plus previously loaded files, with content hashes."""
        spark = files_df.sparkSession
        line_count = size(F.filter(split_lines(col("file_content")), is_filled))
        incoming_df = files_df.select(
            "file_id",
            "arrived_at",
            unhex(sha2("file_content", 256)).alias("digest"),
            line_count.cast("bigint").alias("landed_rows"),
            lit(True).alias("is_new"),
        )
        if not self.ledger.exists(spark):
            return incoming_df
        ledger_df = self.ledger.read(spark)
        loaded_df = ledger_df.filter(col("decision") == "loaded").withColumn(
            "is_new", lit(False)
        )
        new_df = incoming_df.join(ledger_df, "file_id", "left_anti")
        return new_df.unionByName(loaded_df.select(incoming_df.columns))


def _mark_duplicate_files(candidates_df: DataFrame) -> DataFrame:
    """Mark new files as loaded or skipped. A salted aggregation finds the first file per digest."""
    salted_df = candidates_df.withColumn(
        "salt", pmod(xxhash64("file_id"), lit(SALT_GROUPS))
    )
    first_files_df = (
        salted_df.groupBy("digest", "salt")
        .agg(F.min(struct("is_new", "arrived_at", "file_id")).alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy("digest")))
    )
    is_first = col("file_id") == col("first.file_id")
    return (
        salted_df.filter("is_new")
        .join(first_files_df, ["digest", "salt"])
        .select(
            "file_id",
            "arrived_at",
            "digest",
            when(is_first, "loaded").otherwise("skipped").alias("decision"),
            col("first.file_id").alias("first_file_id"),
            when(is_first, col("landed_rows")).otherwise(0).alias("landed_rows"),
        )
    )
