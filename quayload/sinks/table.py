"""A target table, defined by a storage location and an optional catalog name.

::

    <location>/data/          data files
    <location>/layout.json    format, schema and partition columns
    <location>/name.json      last registered catalog name
    <location>/checkpoint/    checkpoint of the stream that writes to the table
    <location>/staging/       in-progress loads
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quayload.errors import (
    InvalidJob,
    SchemaMismatch,
    TableExists,
    UnfinishedLoad,
    UnsafeWrite,
)
from quayload.functions.names import column
from quayload.operators.columns import align_to_schema
from quayload.session import default_settings, run_in_parallel, empty_dataframe
from quayload.sinks.catalog import TableName
from quayload.sinks.layout import TableLayout, format_options
from quayload.sinks.staging import Load, StagingArea, new_load_id
from quayload.sources.formats import resolve_provider
from quayload.storage import Storage, holds_data, join_path

SAVE_MODES = ("append", "overwrite", "ignore", "error")

_STAGED_LAYOUT = "_layout.json"
_STREAM_LOG = "_spark_metadata"
_LOG_OWNERS = {"_delta_log": "delta", _STREAM_LOG: "a stream"}
# Every file has a fixed overhead, so even a small write to many partitions needs many tasks.
_PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"
}


@dataclass(frozen=True)
class Table:
    """A table on any Spark-accessible storage, created and registered on first write."""

    location: str
    name: TableName | None = None
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()

    @property
    def data_path(self) -> str:
        return join_path(self.location, "data")

    @property
    def checkpoint_path(self) -> str:
        return join_path(self.location, "checkpoint")

    def exists(self, spark: SparkSession) -> bool:
        return self.layout(spark) is not None

    def layout(self, spark: SparkSession) -> TableLayout | None:
        """Return the stored layout, or None if the table does not exist.

        Raises if the table is unreadable: treating a corrupt table as missing would make an
        incremental load start over.
        """
        storage = Storage(spark)
        if not storage.exists(self.data_path):
            return None
        if stored_layout := self._saved_layout(spark):
            return stored_layout
        if set(storage.children(self.data_path)) <= {"_temporary"}:
            return None
        return self._layout_of(
            _create_reader(spark, self.format).load(self.data_path).schema
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table's current data by path. Raises if a load is partially committed."""
        self.require_whole(spark)
        layout = self.layout(spark)
        if layout is None:
            raise FileNotFoundError(f"there is no table at {self.location}")
        schema = layout.schema if layout.is_plain_files else None
        return _create_reader(spark, layout.format).load(self.data_path, schema=schema)

    def create(self, spark: SparkSession, schema: StructType) -> None:
        """Create an empty table if none exists. Its schema is enforced on later appends."""
        layout = self._layout_of(schema)
        if self.exists(spark):
            return
        self._require_writable(spark)
        if not layout.is_plain_files:
            self._save(empty_dataframe(spark, schema), self.data_path, "append")
        self._adopt(spark, layout, None)
        self._register(spark, layout)

    def write(
        self, df: DataFrame, mode: str = "append", load: Load | None = None
    ) -> bool:
        """Write ``df`` using one of the `SAVE_MODES`; return False if the write was skipped.

        An append never changes the table's schema: columns are matched by name, missing ones are
        null, and any other difference raises `SchemaMismatch` before anything is written. An
        overwrite keeps the old rows until all new ones are written.

        With a ``load``, the write is all-or-nothing even if interrupted, and is skipped if the
        load ID matches the writer's last committed load.
        """
        if mode not in SAVE_MODES:
            raise InvalidJob(
                f"the save mode must be one of {', '.join(SAVE_MODES)}, not {mode!r}"
            )
        return self._named(df.sparkSession)._write(df, mode, load)

    def require_accepted(self, df: DataFrame, mode: str) -> None:
        """Run the checks that `write` applies to this schema and mode, without writing."""
        self._accepted(df, mode, self.layout(df.sparkSession))

    def open_for_stream(self, stream_df: DataFrame) -> DataFrame:
        """Create the table for Spark's native streaming sink and align the stream to its schema.

        Readers see only the files in the file sink's metadata log, and the sink skips batch IDs
        that are already logged. It therefore cannot write alongside files from another writer or
        restart from a new checkpoint.
        """
        spark = stream_df.sparkSession
        self.recover(spark)
        self.create(spark, stream_df.schema)
        storage = Storage(spark)
        stored_layout = self.layout(spark)
        stream_log = join_path(self.data_path, _STREAM_LOG)
        offset_files = storage.children(join_path(self.checkpoint_path, "offsets"))
        has_data = any(map(holds_data, storage.children(self.data_path)))
        is_new_stream = not (offset_files and storage.exists(stream_log))
        if (
            stored_layout.is_plain_files
            and is_new_stream
            and (has_data or storage.children(stream_log))
        ):
            raise UnsafeWrite(
                f"{self.data_path} holds files that this stream did not write"
            )
        self._require_own_name(spark)
        self._register(spark, stored_layout)
        return self._fit(stream_df, stored_layout)

    def refresh(self, spark: SparkSession) -> None:
        """Invalidate the session's cached file listing for the catalog table."""
        if (name := self._named(spark).name) and name.exists(spark):
            name.refresh(spark)

    def rewrite(
        self, spark: SparkSession, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the table with the result of applying ``transform`` to its data."""
        self.recover(spark)
        self.write(transform(self.read(spark)), "overwrite")

    def replace_partitions(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        An unpartitioned table counts as one partition. ``df`` may be derived from the table
        itself, as the old files are kept until all new ones are written. Set ``arranged`` to skip
        the shuffle when ``df`` is already partitioned for writing.
        """
        spark = df.sparkSession
        table = self._named(spark)
        table.recover(spark)
        table.create(spark, df.schema)
        stored_layout = table.layout(spark)
        aligned_df = table._accepted(df, "append", stored_layout)
        if stored_layout.is_plain_files:
            with table._staging(spark, "partitions").attempt(
                new_load_id(), True
            ) as staging_path:
                table._save(aligned_df, staging_path, "error", arranged)
        else:
            table._save(
                aligned_df,
                self.data_path,
                "overwrite",
                partitionOverwriteMode="dynamic",
            )
        table._register(spark, stored_layout)

    def recover(self, spark: SparkSession) -> dict[str, str | None]:
        """Complete any interrupted commits and return each writer's last load ID.

        Writes do this automatically. Call it before reading data from which a write is derived.
        """
        return {
            writer: staging.finish()
            for writer, staging in self._stagings(spark).items()
        }

    def require_whole(self, spark: SparkSession) -> None:
        """Raise `UnfinishedLoad` if a commit is in progress or was interrupted."""
        if any(staging.is_unfinished() for staging in self._stagings(spark).values()):
            raise UnfinishedLoad(f"a load has only partly landed at {self.location}")

    def _write(self, df: DataFrame, mode: str, load: Load | None) -> bool:
        spark = df.sparkSession
        last_load_ids = self.recover(spark)
        stored_layout = self.layout(spark)
        is_committed = load is not None and last_load_ids.get(load.writer) == load.id
        if stored_layout and (is_committed or mode == "ignore"):
            self._require_own_name(spark)
            self._register(spark, stored_layout)
            return False

        df = self._accepted(df, mode, stored_layout)
        layout = self._layout_of(df.schema)
        overwrite = stored_layout is not None and mode == "overwrite"
        # Staging also identifies the written partitions, which must be added to the catalog.
        if layout.is_plain_files and (
            load or overwrite or (self.name and self.partition_by)
        ):
            self._write_staged(df, stored_layout, overwrite, load or Load(mode))
        else:
            self._write_directly(df, stored_layout, overwrite, load)
        self._register(spark, layout)
        return True

    def _accepted(
        self, df: DataFrame, mode: str, stored_layout: TableLayout | None
    ) -> DataFrame:
        if stored_layout and mode == "error":
            raise TableExists(f"there already is a table at {self.location}")
        aligned_df = (
            self._fit(df, stored_layout) if stored_layout and mode == "append" else df
        )
        self._layout_of(aligned_df.schema)
        self._require_writable(df.sparkSession)
        return aligned_df

    def _write_staged(
        self,
        df: DataFrame,
        stored_layout: TableLayout | None,
        overwrite: bool,
        load: Load,
    ) -> None:
        spark = df.sparkSession
        layout = self._layout_of(df.schema)
        with self._staging(spark, load.writer).attempt(
            load.id, overwrite
        ) as staging_path:
            self._save(df, staging_path, "error")
            if overwrite:
                Storage(spark).write_text(
                    join_path(staging_path, _STAGED_LAYOUT), layout.to_json()
                )
            else:
                self._adopt(spark, layout, stored_layout)

    def _write_directly(
        self,
        df: DataFrame,
        stored_layout: TableLayout | None,
        overwrite: bool,
        load: Load | None,
    ) -> None:
        spark = df.sparkSession
        options = {"partitionOverwriteMode": "static"}
        if load and load.id.isdecimal():
            # Idempotent write: Delta checks for a replayed batch within the write's transaction.
            options |= {"txnAppId": load.writer, "txnVersion": load.id}
        self._save(
            df, self.data_path, "overwrite" if overwrite else "append", **options
        )
        self._adopt(spark, self._layout_of(df.schema), stored_layout)
        if load:
            self._staging(spark, load.writer).acknowledge(load.id)

    def _make_room(self, spark: SparkSession, staging_path: str) -> None:
        """Truncate the table if a layout file is staged, otherwise only the affected partitions."""
        storage = Storage(spark)
        layout_path = join_path(staging_path, _STAGED_LAYOUT)
        if not storage.exists(layout_path):
            paths = [
                join_path(self.data_path, partition)
                for partition in self._partitions(spark, staging_path)
            ]
            run_in_parallel(
                spark, [partial(_overwrite_with_empty, spark, path) for path in paths]
            )
            return
        table = self._named(spark)
        layout = TableLayout.from_json(storage.read_text(layout_path))
        _overwrite_with_empty(spark, self.data_path)
        table._adopt(spark, layout, self._saved_layout(spark))
        if table.name:
            table._register(spark, layout)
            table.name.sync_partitions(spark, layout)

    def _announce(self, spark: SparkSession, staging_path: str) -> None:
        """Add the staged partitions to the catalog without listing existing partitions."""
        name = self._saved_layout(spark).partition_by and self._named(spark).name
        if name and name.exists(spark):
            name.add_partitions(spark, self._partitions(spark, staging_path))

    def _partitions(self, spark: SparkSession, root: str) -> list[str]:
        """List the partition directories under ``root`` as relative paths."""
        storage, partitions = Storage(spark), [()]
        for _ in self._saved_layout(spark).partition_by:
            listings = (
                (parent, storage.children(join_path(root, *parent), "*=*"))
                for parent in partitions
            )
            partitions = [
                (*parent, name) for parent, names in listings for name in names
            ]
        return ["/".join(segments) for segments in partitions]

    def _save(
        self,
        df: DataFrame,
        path: str,
        mode: str,
        arranged: bool = False,
        **options: str,
    ) -> None:
        spark = df.sparkSession
        needs_rebalance = self.partition_by and not arranged
        if needs_rebalance:
            # Rebalance to avoid small files while still splitting skewed partitions.
            df = df.hint("rebalance", *map(column, self.partition_by))
        writer = df.write.options(**format_options(self.format), **options)
        with default_settings(
            spark, _PARTITIONED_WRITE_SETTINGS if needs_rebalance else {}
        ):
            writer.save(
                path,
                resolve_provider(spark, self.format),
                mode,
                list(self.partition_by) or None,
            )

    def _stagings(self, spark: SparkSession) -> dict[str, StagingArea]:
        writers = filter(
            holds_data, Storage(spark).children(join_path(self.location, "staging"))
        )
        return {writer: self._staging(spark, writer) for writer in writers}

    def _staging(self, spark: SparkSession, writer: str) -> StagingArea:
        folder = join_path(self.location, "staging", writer)
        callbacks = partial(self._make_room, spark), partial(self._announce, spark)
        return StagingArea(Storage(spark), folder, self.data_path, *callbacks)

    def _named(self, spark: SparkSession) -> Table:
        """Return the table, defaulting to its saved catalog name if that still points here."""
        name = None if self.name else self._saved_name(spark)
        return (
            replace(self, name=name)
            if name and name.is_at(spark, self.data_path)
            else self
        )

    def _saved_name(self, spark: SparkSession) -> TableName | None:
        text = Storage(spark).text_if_any(self._name_path)
        return TableName(**json.loads(text)) if text else None

    @property
    def _name_path(self) -> str:
        return join_path(self.location, "name.json")

    @property
    def _layout_path(self) -> str:
        return join_path(self.location, "layout.json")

    def _saved_layout(self, spark: SparkSession) -> TableLayout | None:
        text = Storage(spark).text_if_any(self._layout_path)
        return TableLayout.from_json(text) if text else None

    def _layout_of(self, schema: StructType) -> TableLayout:
        return TableLayout.of(self.format, schema, tuple(self.partition_by))

    def _fit(self, df: DataFrame, stored_layout: TableLayout) -> DataFrame:
        if (stored_layout.format, stored_layout.partition_by) != (
            self.format,
            tuple(self.partition_by),
        ):
            raise SchemaMismatch(
                f"the table at {self.location} is {stored_layout.format}, "
                f"partitioned by {list(stored_layout.partition_by)}"
            )
        return align_to_schema(df, stored_layout.schema)

    def _adopt(
        self,
        spark: SparkSession,
        layout: TableLayout,
        stored_layout: TableLayout | None,
    ) -> None:
        """Save a changed layout and drop the catalog entry so it is recreated with that layout."""
        if layout.is_plain_files and layout != stored_layout:
            storage = Storage(spark)
            storage.write_text(self._layout_path, layout.to_json())
            storage.make_folder(self.data_path)
            if self.name:
                self.name.drop(spark)

    def _register(self, spark: SparkSession, layout: TableLayout) -> None:
        spark.catalog.refreshByPath(self.data_path)
        if self.name:
            if self.name != self._saved_name(spark):
                Storage(spark).write_text(
                    self._name_path, json.dumps(asdict(self.name))
                )
            self.name.register(spark, self.data_path, layout)

    def _require_writable(self, spark: SparkSession) -> None:
        """Reject a path with another writer's log, which would hide new files or be deleted."""
        storage = Storage(spark)
        for log_name, owner in _LOG_OWNERS.items():
            if owner != self.format and storage.exists(
                join_path(self.data_path, log_name)
            ):
                raise UnsafeWrite(f"{self.data_path} is managed by {owner}")
        self._require_own_name(spark)

    def _require_own_name(self, spark: SparkSession) -> None:
        if self.name:
            self.name.require_free_or_at(spark, self.data_path)


def _overwrite_with_empty(spark: SparkSession, folder: str) -> None:
    """Clear a directory with an empty write, partitioned so that no empty data file is created."""
    writer = spark.range(0).withColumn("part", lit(0)).write.partitionBy("part")
    writer.save(folder, "parquet", "overwrite", partitionOverwriteMode="static")


def _create_reader(spark: SparkSession, table_format: str) -> DataFrameReader:
    return spark.read.format(resolve_provider(spark, table_format)).options(
        **format_options(table_format)
    )
