"""Move ingested files from an inbox to an archive, running the moves on the executors.

Before writing, a load records its files in a manifest with their sizes and modification times.
Archiving uses only that manifest, so it is safe to retry after a crash. It never touches files that
arrived during the load, including new files that reuse an old name.
"""

from __future__ import annotations

import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace

from quayload.errors import InvalidJob
from quayload.storage import Storage, join_path

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {
    "abfs": "abfs",
    "abfss": "abfss",
    "file": "file",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "viewfs": "viewfs",
}
_URI = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)
_MANIFEST_SCHEMA = "folder string, name string, size bigint, modified_ns bigint"
_ARCHIVED_MARKER = "_ARCHIVED"

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def validate_archive(spark: SparkSession, inbox: str, archive: str) -> None:
    """Check that files can be renamed into the archive and that it won't be read as input."""
    storage = Storage(spark)
    inbox = storage.qualify(inbox)
    archive = storage.qualify(archive)
    scheme, authority, _ = _split_uri(archive)
    if (scheme, authority) != _split_uri(inbox)[:2]:
        raise InvalidJob("the archive must be on the same file system as the inbox")
    if scheme not in _ARROW_SCHEMES:
        raise InvalidJob(
            f"cannot archive on {scheme}; supported are {', '.join(_ARROW_SCHEMES)}"
        )
    if storage.is_within(archive, inbox):
        raise InvalidJob("the archive must lie outside the inbox")


def build_file_manifest(names_df: DataFrame, folder: str) -> DataFrame:
    """Look up ``size`` and ``modified_ns`` for each ``name`` under a fully qualified ``folder``."""
    return _with_folder(names_df, folder).mapInArrow(
        _describe_batches, _MANIFEST_SCHEMA
    )


def archive_files(spark: SparkSession, manifest_path: str, destination: str) -> int:
    """Archive the manifest's files that are unchanged in the inbox; return the number moved."""
    storage = Storage(spark)
    marker_path = join_path(manifest_path, _ARCHIVED_MARKER)
    if not storage.exists(manifest_path) or storage.exists(marker_path):
        return 0
    moved_count = _run_file_moves(
        spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path),
        _move_batches,
        destination,
    )
    storage.write_text(marker_path)
    return moved_count


def claim_files(names_df: DataFrame, folder: str, destination: str) -> int:
    """Move the current files to ``destination`` under unique names; return the number moved.

    Subdirectories are preserved. Each file name gets a prefix, which `strip_claim_prefix` removes.
    """
    files_df = _with_folder(names_df, folder).withColumn(
        "prefix", lit(f"{uuid.uuid4().hex[-12:]}~")
    )
    return _run_file_moves(
        files_df, lambda batches: _move_batches(_describe_batches(batches)), destination
    )


def strip_claim_prefix(path: Column) -> Column:
    return regexp_replace(path, "(?<![^/])[0-9a-f]+~(?=[^/]*$)", "")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified directory URI to an Arrow file system and a path within it."""
    scheme, authority, path = _split_uri(uri)
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES[scheme]}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path


def _with_folder(names_df: DataFrame, folder: str) -> DataFrame:
    return names_df.select(lit(folder).alias("folder"), "name")


def _run_file_moves(files_df: DataFrame, move_fn: Callable, destination: str) -> int:
    files_df = files_df.withColumn(
        "destination", lit(Storage(files_df.sparkSession).qualify(destination))
    )
    return (
        files_df.mapInArrow(move_fn, "moved bigint").agg(F.sum("moved")).first()[0] or 0
    )


def _split_uri(uri: str) -> tuple[str, ...]:
    return _URI.fullmatch(uri).groups(default="")


def _stat_files(batch: pa.RecordBatch) -> tuple[fs.FileSystem, list[fs.FileInfo]]:
    filesystem, folder = open_folder(batch["folder"][0].as_py())
    paths = [f"{folder}/{name}" for name in batch["name"].to_pylist()]
    return filesystem, filesystem.get_file_info(paths)


def _describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, file_infos = _stat_files(batch)
        sizes = pa.array([info.size for info in file_infos], pa.int64())
        mtimes = pa.array([info.mtime_ns for info in file_infos], pa.int64())
        yield batch.append_column("size", sizes).append_column("modified_ns", mtimes)


def _target_path(destination: str, path: str, prefix: str) -> str:
    folder, name = posixpath.split(path)
    return posixpath.join(destination, folder, prefix + name)


def _move_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move unchanged files, skipping any that a previous task attempt already moved."""
    for batch in batches:
        filesystem, file_infos = _stat_files(batch)
        _, destination = open_folder(batch["destination"][0].as_py())
        moves = {
            info.path: _target_path(destination, entry["name"], entry.get("prefix", ""))
            for entry, info in zip(batch.to_pylist(), file_infos, strict=True)
            if info.is_file
            and (info.size, info.mtime_ns) == (entry["size"], entry["modified_ns"])
        }
        for folder in {posixpath.dirname(target) for target in moves.values()}:
            filesystem.create_dir(folder)
        for source, target in moves.items():
            filesystem.move(source, target)
        yield pa.record_batch({"moved": [len(moves)]})
