"""Look up data source formats by name."""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from quayload.errors import InvalidJob

Reader = DataFrameReader | DataStreamReader

BUILT_IN_FORMATS = ("csv", "json", "orc", "parquet", "text", "xml")

# By default, a file stream skips files more than a week older than the latest file it has seen.
ANY_FILE_AGE = {"maxFileAge": "100000d"}

# Spark ships the Avro format, but only the optional spark-avro package registers its short name.
_CLASS_NAMES = {"avro": "org.apache.spark.sql.avro.AvroFileFormat"}
_NOT_FOUND = re.compile("Failed to find (the )?data source")


def resolve_provider(spark: SparkSession, name: str) -> str:
    """Return the provider to pass to ``format()``. Raise `InvalidJob` if it is not installed."""
    if name in BUILT_IN_FORMATS:
        return name
    if name in _CLASS_NAMES:
        return name if _is_installed(spark, name) else _CLASS_NAMES[name]
    if not _is_installed(spark, name):
        raise InvalidJob(
            f"the format {name!r} is unknown or its connector is not installed"
        )
    return name


def _is_installed(spark: SparkSession, name: str) -> bool:
    """Check whether a format is installed by loading it without a path.

    The missing path may cause other errors, so only a failed data source lookup returns False.
    """
    try:
        spark.read.format(name).schema("probe string").load()
    except (PySparkException, Py4JJavaError) as error:
        return not _NOT_FOUND.search(str(error))
    return True
