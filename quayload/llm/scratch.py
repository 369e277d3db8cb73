"""Intermediate tables that truncate lineage, stored in a directory shared by all executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayload.session import default_settings, get_shared_scratch_dir
from quayload.storage import ScratchFolder, Storage

_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}
# Once a result is written to shared storage, its upstream shuffle files only waste disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def new_folder(spark: SparkSession) -> ScratchFolder:
    return ScratchFolder(Storage(spark), get_shared_scratch_dir(spark))


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and read it back. The files are kept because reads are lazy."""
    return _write_and_read(rows, new_folder(rows.sparkSession).path)


class Scratch:
    """Context manager that tracks a job's intermediate tables and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: list[ScratchFolder] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for folder in self._folders:
            folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame and read it back.

        Materialize a per-key aggregate before joining it to rows with a hot key: Spark splits a
        skewed join only if it shuffles both sides for that join, and it does not reshuffle an
        aggregate.
        """
        self._folders.append(new_folder(rows.sparkSession))
        return _write_and_read(rows, self._folders[-1].path)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
