"""Session helpers: settings, shared scratch space, caching and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayload.errors import InvalidJob

T = TypeVar("T")

_SETTINGS_LOCK = threading.Lock()
_SETTING_REF_COUNTS: Counter[tuple[str, str]] = Counter()


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, set by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir
    if sc.master.partition("[")[0] != "local":
        raise InvalidJob(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayload-"))
    return sc.getCheckpointDir()


def is_jvm_timezone_utc(spark: SparkSession) -> bool:
    """Return whether the JVM time zone is UTC. JDBC uses it regardless of the session time zone."""
    timezone = spark._jvm.java.util.TimeZone.getDefault()
    return timezone.getRawOffset() == 0 and not timezone.observesDaylightTime()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply defaults for SQL settings that the caller has not set.

    Settings are shared across a session's threads, so use this only for those that do not affect
    results. Contexts may overlap: a setting is unset when the last context using it exits.
    """
    session_id = spark._jsparkSession.sessionUUID() if settings else None
    with _SETTINGS_LOCK:
        applied_keys = [
            key
            for key in settings
            if _SETTING_REF_COUNTS[session_id, key] or not spark.conf.get(key, None)
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _SETTING_REF_COUNTS[session_id, key] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in applied_keys:
                _SETTING_REF_COUNTS[session_id, key] -= 1
                if not _SETTING_REF_COUNTS[session_id, key]:
                    del _SETTING_REF_COUNTS[session_id, key]
                    spark.conf.unset(key)


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for reading many small files. Results are not affected.

    By default Spark reads at most 32 files per task, and each task writes a tiny file to the table.
    A stream also launches one task per file just for file listing.
    """
    settings = {
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_parallelism(
            spark
        ),
    }
    return default_settings(spark, settings)


def new_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create an isolated session for settings that would change the caller's query results."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        is_modifiable = not key.startswith("spark.") or new_session.conf.isModifiable(
            key
        )
        if is_modifiable and inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. Unlike ``createDataFrame``, this starts no Python worker."""
    return spark.range(0).select().to(schema.toNullable())


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared scratch directory to survive executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_scratch_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, keep_partitions: bool = False) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context, letting adaptive execution size its partitions.

    ``keep_partitions`` preserves the partitioning of the last shuffle, so a join on the same key
    avoids another shuffle. Lineage is kept, so a lost executor's blocks are recomputed.
    """
    aqe_settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with default_settings(rows.sparkSession, {} if keep_partitions else aqe_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], T]], limit: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
