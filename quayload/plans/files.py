"""Load incoming files into a table and archive them, in batch or streaming mode."""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayload.errors import InvalidJob, ReusedName
from quayload.plans.arguments import JobArguments
from quayload.plans.parts import (
    INCREMENTAL_KEYS,
    SHAPE_KEYS,
    TRIGGER_KEYS,
    RowTransform,
    load_declared_schema,
    apply_filter,
    resolve_incremental_target,
    parse_load_mode,
    parse_stream_trigger,
    resolve_target_table,
)
from quayload.session import cached, small_file_settings
from quayload.sinks.incremental import IncrementalTable
from quayload.sinks.staging import Load
from quayload.sinks.table import Table
from quayload.sources.archive import (
    archive_files,
    validate_archive,
    claim_files,
    build_file_manifest,
)
from quayload.sources.files import FileSource
from quayload.sources.formats import resolve_provider
from quayload.sources.listing import root_folder
from quayload.storage import Storage, join_path
from quayload.streaming.writer import AVAILABLE_NOW, Trigger, stream_to_table

log = logging.getLogger(__name__)

FILE_FORMATS = ("csv", "json", "text", "xml", "avro", "orc", "parquet", "delta")
_UNTYPED_FORMATS = ("csv", "json", "xml")

FILE_KEYS = (
    "file_path",
    "header",
    "delimiter",
    "multi_line",
    "reader_options",
    "file_name_columns",
    "file_path_column",
    "filter",
    "archive_processed_files",
    "archive_dir",
    "stream_api",
    *SHAPE_KEYS,
    *INCREMENTAL_KEYS,
    *TRIGGER_KEYS,
)


@dataclass(frozen=True)
class FileLoad:
    """Loads the files currently in an inbox, then moves them to ``<archive>/<load id>/``.

    With archiving enabled, each file is loaded exactly once even if a run is interrupted, and new
    files may reuse earlier file names. An empty inbox leaves the table unchanged in every mode.
    """

    source: FileSource
    table: Table
    shape: RowTransform = RowTransform()
    filter: str | None = None
    archive_dir: str | None = None
    mode: str = "append"
    increment: IncrementalTable | None = None

    def run(self, spark: SparkSession) -> None:
        self.archive(spark)
        if self.land(spark):
            self.archive(spark)

    def land(self, spark: SparkSession) -> bool:
        """Load the inbox files into the table and return whether anything was written."""
        source_df = self._read(spark)
        if source_df is None:
            return False
        df = self.shape.apply(apply_filter(source_df, self.filter))
        files_df = self.source.files(spark, source_df)
        if files_df.isEmpty():
            log.info("found no files at %s", self.source.path)
            if self.mode not in ("ignore", "error"):
                self.table.create(spark, df.schema)
            return False

        load = Load(_inbox_writer_name(spark, self.source))
        if self.archive_dir:
            manifest_df = build_file_manifest(
                files_df, root_folder(spark, self.source.path)
            )
            manifest_df.write.parquet(self._manifest(load.id))
        with small_file_settings(spark):
            if self.increment is None:
                return self.table.write(df, self.mode, load)
            self.increment.load(df, load=load)
        return True

    def archive(self, spark: SparkSession) -> None:
        """Recover the last committed load and archive its remaining source files."""
        load_id = self._last_load(spark)
        if load_id and self.archive_dir:
            destination = join_path(self.archive_dir, load_id)
            if moved_count := archive_files(
                spark, self._manifest(load_id), destination
            ):
                log.info(
                    "load %s: moved %d files to %s", load_id, moved_count, destination
                )

    def _last_load(self, spark: SparkSession) -> str | None:
        return self.table.recover(spark).get(_inbox_writer_name(spark, self.source))

    def _manifest(self, load_id: str) -> str:
        return join_path(self.table.location, "manifests", load_id)

    def _read(self, spark: SparkSession) -> DataFrame | None:
        """Read the inbox, or return None if it is empty.

        A missing path is treated as empty only if archiving is enabled and it was loaded before.
        """
        try:
            return self.source.read_if_any(spark)
        except AnalysisException as error:
            may_be_archived = (
                self.archive_dir and error.getCondition() == "PATH_NOT_FOUND"
            )
            if may_be_archived and self._last_load(spark):
                return None
            raise


@dataclass(frozen=True)
class FileStream:
    """Appends files to a table as they arrive.

    Spark tracks files by path only. With archiving enabled, new files are therefore claimed first:
    they are renamed and moved to ``<archive>/claimed``, which Spark reads from. This allows file
    names to be reused. Spark moves each batch's files to ``<archive>/landed`` in the next batch.

    Without archiving, files stay in place, and replacing one raises `ReusedName`.
    """

    source: FileSource
    table: Table
    shape: RowTransform = RowTransform()
    filter: str | None = None
    archive_dir: str | None = None
    trigger: Trigger = AVAILABLE_NOW

    def run(self, spark: SparkSession) -> None:
        """Load the available files or, with a processing-time trigger, run until stopped."""
        prepare_files = (
            self._claim_arrivals if self.archive_dir else self._refuse_replaced_files
        )
        with small_file_settings(spark):
            prepare_files(spark)
            stream_df = self.shape.apply(
                apply_filter(self._arrivals(spark), self.filter)
            )
            query = stream_to_table(stream_df, self.table, self.trigger)
            try:
                while self.trigger.seconds and not query.awaitTermination(
                    self.trigger.seconds
                ):
                    prepare_files(spark)
                query.awaitTermination()
            finally:
                query.stop()
        self.table.refresh(spark)

    def _arrivals(self, spark: SparkSession) -> DataFrame:
        if not self.archive_dir:
            return self.source.stream(spark)
        options = {**self.source.options, "pathGlobFilter": "*"}
        source = replace(self.source, path=self._claims(spark), options=options)
        landed_dir = join_path(self.archive_dir, "landed")
        return source.stream(
            spark, claimed=True, cleanSource="archive", sourceArchiveDir=landed_dir
        )

    def _claims(self, spark: SparkSession) -> str:
        return join_path(
            self.archive_dir, "claimed", _inbox_writer_name(spark, self.source)
        )

    def _claim_arrivals(self, spark: SparkSession) -> None:
        """Move new files from the inbox to the claimed directory.

        Each file is always in one of the two locations, so an interruption cannot lose data.
        """
        storage = Storage(spark)
        claimed_dir = self._claims(spark)
        try:
            files_df = self.source.files(spark)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND" and storage.exists(claimed_dir):
                return
            raise
        storage.make_folder(claimed_dir)
        if not files_df.isEmpty():
            inbox = root_folder(spark, self.source.path)
            log.info("claimed %d files", claim_files(files_df, inbox, claimed_dir))

    def _refuse_replaced_files(self, spark: SparkSession) -> None:
        seen_table = Table(join_path(self.table.location, "seen_files"))
        inbox = root_folder(spark, self.source.path)
        current_df = self.source.versions(spark)
        seen_table.create(spark, current_df.schema)
        seen_df = seen_table.read(spark)
        with cached(current_df.subtract(seen_df)) as new_df:
            replaced_name = (
                new_df.join(seen_df, "name", "left_semi").agg(F.min("name")).first()[0]
            )
            if replaced_name is not None:
                raise ReusedName(
                    f"{join_path(inbox, replaced_name)} has changed since the stream found it: "
                    "give it a new name, or let the job archive its files"
                )
            if not new_df.isEmpty():
                seen_table.write(new_df)


def plan_files(
    spark: SparkSession, args: JobArguments, default_format: str | None
) -> FileLoad | FileStream:
    """Build the batch or streaming plan for a file job."""
    args.allow_only(FILE_KEYS)
    source = _build_file_source(
        spark, args, args.choice("src_sys_format", FILE_FORMATS, default_format)
    )
    table = resolve_target_table(spark, args)
    if Storage(spark).is_within(table.data_path, source.path):
        raise InvalidJob("the table must lie outside the inbox")
    transform = RowTransform.from_arguments(
        spark, args, "auto" if source.format == "json" else "never"
    )
    condition = args.text("filter")
    archive_dir = _parse_archive_dir(spark, args, source)
    if args.flag("stream_api"):
        args.choice("outputmode", ["append"], "append")
        return FileStream(
            source, table, transform, condition, archive_dir, parse_stream_trigger(args)
        )
    mode = parse_load_mode(args)
    incremental_target = resolve_incremental_target(args, table, mode)
    return FileLoad(
        source, table, transform, condition, archive_dir, mode, incremental_target
    )


def _inbox_writer_name(spark: SparkSession, source: FileSource) -> str:
    """Derive a writer name from the inbox path so multiple inboxes can share a table or archive."""
    inbox = Storage(spark).qualify(source.path)
    return "inbox-" + hashlib.sha256(inbox.encode()).hexdigest()[:16]


def _build_file_source(
    spark: SparkSession, args: JobArguments, file_format: str
) -> FileSource:
    """Build the file source from the job arguments.

    Self-describing formats use their embedded schema. They use a declared schema only when
    streaming, since a stream may start before any files exist.
    """
    resolve_provider(spark, file_format)
    has_stream_schema = args.flag("stream_api") and "table_schema" in args
    options = {}
    if file_format == "csv":
        options = {"header": args.flag("header"), "sep": args.text("delimiter", ",")}
    if file_format == "json":
        options = {"multiLine": args.flag("multi_line", True)}
    return FileSource(
        args.required("file_path"),
        file_format,
        (
            load_declared_schema(spark, args)
            if has_stream_schema or file_format in _UNTYPED_FORMATS
            else None
        ),
        {**options, **args.mapping("reader_options")},
        args.mapping("file_name_columns"),
        args.text("file_path_column"),
    )


def _parse_archive_dir(
    spark: SparkSession, args: JobArguments, source: FileSource
) -> str | None:
    if not args.flag("archive_processed_files"):
        return None
    if source.format == "delta":
        raise InvalidJob("archiving the files of a Delta table would break it")
    validate_archive(spark, source.path, args.required("archive_dir"))
    return args.text("archive_dir")
