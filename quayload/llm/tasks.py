"""Python steps inside Spark tasks: rows travel as Arrow batches and are held a chunk at a time."""

from __future__ import annotations

import io
import pickle
import zipfile
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter, length_hint
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from quayload.llm.scratch import new_folder
from quayload.storage import Storage, join_path

T = TypeVar("T")
Rows = Iterable[Any]

# Small enough for the arrays made from a chunk of text to stay in the processor's cache.
CHUNK_BYTES = 1 << 19
_BYTES_PER_ROW = 64
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).resolve().parent.parent
_ARCHIVE = f"{_PACKAGE.name}-tasks.zip"


def chunk_rows(rows: Rows) -> Iterator[list]:
    """Lists of about `CHUNK_BYTES` of rows. A longer row is never cut."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += _BYTES_PER_ROW + sum(map(length_hint, row))
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def map_rows(
    frame: DataFrame, step: Callable[..., Rows], schema: str, *arguments
) -> DataFrame:
    """The tuples that ``step(rows, *arguments)`` yields for the named tuples of each partition."""
    prepare_workers(frame.sparkSession)
    names = frame.columns
    result = to_arrow_schema(DataType.fromDDL(schema))

    def read(batches: Iterable[pa.RecordBatch]) -> Rows:
        row = namedtuple("Row", names)
        for batch in batches:
            yield from map(row, *(values.to_pylist() for values in batch.columns))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_rows(step(read(batches), *arguments)):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk), result.types)), result
            )

    run.__name__ = step.__name__
    return frame.mapInArrow(run, schema)


def map_groups(
    frame: DataFrame,
    order: Sequence[str],
    step: Callable[..., Rows],
    schema: str,
    *arguments,
) -> DataFrame:
    """Like `map_rows`, but once for each value of the first ``order`` column.

    Unlike ``applyInArrow`` it streams a group, sorted, and packs small groups into one batch.
    """

    def each_group(rows: Rows) -> Rows:
        for _, group in groupby(rows, attrgetter(order[0])):
            yield from step(group, *arguments)

    each_group.__name__ = step.__name__
    return map_rows(
        frame.repartition(order[0]).sortWithinPartitions(*order), each_group, schema
    )


def tree_aggregate(
    frame: DataFrame, step: Callable[..., T], merge: Callable[[T, T], T], *arguments
) -> T:
    """Merge the fixed-size summaries ``step(rows, *arguments)`` of all partitions, in a tree."""

    def pickled(rows: Rows) -> Rows:
        yield (pickle.dumps(step(rows, *arguments)),)

    def add(total: T, row: tuple[bytes]) -> T:
        return merge(total, pickle.loads(row[0]))

    pickled.__name__ = step.__name__
    summaries = map_rows(frame, pickled, "summary binary")
    return summaries.rdd.treeAggregate(step([], *arguments), add, merge, depth=3)


def prepare_workers(spark: SparkSession) -> None:
    """Send this library to the executors, and bound Arrow batches unless the session does."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 8 * CHUNK_BYTES)
    context = spark.sparkContext
    if not _PACKAGE.is_dir() or any(
        path.endswith(_ARCHIVE) for path in context.listFiles
    ):
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE.parent))
    storage = Storage(spark)
    path = storage.qualify(join_path(new_folder(spark).path, _ARCHIVE))
    storage.write_bytes(path, content.getvalue())
    context.addPyFile(path)
