"""Write streaming micro-batches to landing tables exactly once.

A stream that appends to one table uses Spark's built-in sink, whose commit log exposes only complete
batches to readers. That sink cannot write to multiple tables or overwrite one, so streams that need
either pass each batch to `Table.write`.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from quayload.errors import InvalidJob
from quayload.sinks.layout import format_options
from quayload.sinks.staging import Load
from quayload.sinks.table import Table
from quayload.sources.formats import resolve_provider
from quayload.storage import Storage, join_path

_UNIT_SECONDS = {"millisecond": 0.001, "second": 1, "minute": 60, "hour": 3600}
_INTERVAL = re.compile(rf"([1-9]\d*) ({'|'.join(_UNIT_SECONDS)})s?")


@dataclass(frozen=True)
class Trigger:
    """A micro-batch trigger: run indefinitely at an interval, or process available data and stop."""

    interval: str | None = None

    def __post_init__(self):
        if self.interval and not _INTERVAL.fullmatch(self.interval):
            raise InvalidJob(
                f"a trigger interval must be like '10 seconds', not {self.interval!r}"
            )

    @property
    def seconds(self) -> float | None:
        match = _INTERVAL.fullmatch(self.interval or "")
        return match and int(match[1]) * _UNIT_SECONDS[match[2]]

    @property
    def settings(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


AVAILABLE_NOW = Trigger()


def write_batches(
    stream_df: DataFrame,
    tables: Sequence[Table],
    write_fn: Callable[[DataFrame, Load], object],
    trigger: Trigger = AVAILABLE_NOW,
    output_mode: str = "append",
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_fn`` with each batch and the `Load` that identifies it.

    Spark replays any batch it has not committed to the checkpoint. A replayed batch gets the same
    `Load`, which lets `Table.write` skip it if it was already written.

    Args:
        tables: The tables that ``write_fn`` writes to.
        checkpoint: The checkpoint directory. Defaults to the first table's checkpoint path.
    """
    spark = stream_df.sparkSession
    checkpoint = checkpoint or tables[0].checkpoint_path
    writer_name = _writer_name(spark, checkpoint)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_fn(batch_df, Load(writer_name, str(batch_id)))
        # Batches run in a cloned session, so the caller's file listing would otherwise go stale.
        for table in tables:
            table.refresh(spark)

    return (
        stream_df.writeStream.foreachBatch(write_batch)
        .trigger(**trigger.settings)
        .start(outputMode=output_mode, checkpointLocation=checkpoint)
    )


def stream_to_table(
    stream_df: DataFrame, table: Table, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append a stream to a table. A plain-file table accepts no other writes afterwards."""
    spark = stream_df.sparkSession
    writer = table.open_for_stream(stream_df).writeStream.trigger(**trigger.settings)
    query = writer.options(**format_options(table.format)).start(
        table.data_path,
        resolve_provider(spark, table.format),
        partitionBy=list(table.partition_by) or None,
        checkpointLocation=table.checkpoint_path,
    )
    if table.name and trigger.interval:
        spark.streams.addListener(_TableRefresher(spark, table, query))
    return query


def stream_over_table(
    aggregated_df: DataFrame, table: Table, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Overwrite a table with the complete result of a streaming aggregation after each batch."""

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        if not table.write(batch_df, "overwrite", load):
            # A skipped batch must still be evaluated, or its state would not be committed.
            batch_df.write.save(format="noop", mode="append")

    table.create(aggregated_df.sparkSession, aggregated_df.schema)
    return write_batches(aggregated_df, [table], write_batch, trigger, "complete")


class _TableRefresher(StreamingQueryListener):
    """Refreshes the session's cached file listing for a table while a query runs."""

    def __init__(self, spark: SparkSession, table: Table, query: StreamingQuery):
        self._session = spark
        self._table = table
        self._run_id = query.runId

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if str(event.progress.runId) == self._run_id:
            self._table.refresh(self._session)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if str(event.runId) == self._run_id:
            self._session.streams.removeListener(self)


def _writer_name(spark: SparkSession, checkpoint: str) -> str:
    """Get or create a writer name for this checkpoint, since batch ids restart with a new one."""
    storage = Storage(spark)
    path = join_path(checkpoint, "writer")
    name = storage.text_if_any(path)
    if not name:
        name = f"stream-{uuid.uuid4().hex}"
        storage.write_text(path, name)
    return name
