"""List files as DataFrames, resolve relative paths and parse ``name=value`` partitions."""

from __future__ import annotations

import re
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    every,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    when,
)

from quayload.session import small_file_settings
from quayload.sources.formats import Reader
from quayload.storage import NULL_PARTITION_VALUE, Storage

_SCHEME_AND_AUTHORITY = r"^[^:/]+:(?://[^/]*)?"
# Candidate partition column types, narrowest first. The fallback is string.
_PARTITION_TYPES = ("int", "bigint", "date")


def open_files(spark: SparkSession, reader: Reader, path: str) -> DataFrame:
    """Load a path with file listing limited to one task per core.

    Spark lists files eagerly on load, by default with one task per directory. With many small
    directories, the task result overhead far exceeds the size of the listing itself.
    """
    with small_file_settings(spark):
        return reader.load(path)


def open_as_binary(spark: SparkSession, path: str) -> DataFrame:
    """Recursively load the files under a path using Spark's ``binaryFile`` format."""
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    return open_files(spark, reader, path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of a DataFrame, including empty files.

    Converts Spark's own file listing to a DataFrame entirely within the JVM.
    """
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    return uris_df.select(percent_decode(col("value")).alias("path"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's ``path`` and ``name``. A missing directory yields no rows."""
    folder_exists = Storage(spark).exists(folder)
    paths_df = list_input_files(
        open_as_binary(spark, folder) if folder_exists else spark.range(0)
    )
    return paths_df.withColumn("name", substring_index("path", "/", -1))


def root_folder(spark: SparkSession, path: str) -> str:
    """Return the qualified base directory of a path.

    This is the directory itself, a file's parent, or a glob's last directory before any wildcard.
    """
    storage = Storage(spark)
    segments = storage.qualify(path).split("/")
    base_path = "/".join(
        takewhile(lambda segment: not re.search(r"[*?\[{]", segment), segments)
    )
    return base_path.rpartition("/")[0] if storage.is_file(base_path) else base_path


def path_relative_to(root: str, path: Column) -> Column:
    """Return a file's path relative to a qualified directory, without a leading slash."""
    depth = re.sub(_SCHEME_AND_AUTHORITY, "", root).rstrip("/").count("/")
    return regexp_replace(path, rf"{_SCHEME_AND_AUTHORITY}/(?:[^/]*/){{{depth}}}", "")


def infer_partition_types(paths_df: DataFrame) -> dict[str, str]:
    """Infer partition column names and types from a column of relative paths, outermost first.

    Each column gets the narrowest type that round-trips all its values, so ``007`` stays a string.
    """
    partition_paths_df = paths_df.toDF("path").filter(col("path").rlike("=.*/"))
    if partition_paths_df.isEmpty():
        return {}
    names = regexp_extract_all("path", lit("(?<![^/])([^/=]+)=[^/]*/"))
    segments_df = partition_paths_df.select(
        "path", posexplode(names).alias("depth", "name")
    )
    value = extract_partition_value(col("path"), col("name"))
    candidates = [
        when(every(value.try_cast(dtype).cast("string").eqNullSafe(value)), dtype)
        for dtype in _PARTITION_TYPES
    ]
    rows = (
        segments_df.groupBy("name")
        .agg(F.min("depth"), coalesce(*candidates, lit("string")))
        .collect()
    )
    return {
        name: dtype for name, _, dtype in sorted(rows, key=lambda row: (row[1], row[0]))
    }


def extract_partition_value(path: Column, name: Column) -> Column:
    """Extract a partition column's value from a relative path, or null if it is absent."""
    pattern = concat(lit(r"(?<![^/])\Q"), name, lit(r"\E=([^/]*)/"))
    value = get(regexp_extract_all(path, pattern), 0)
    return percent_decode(when(~value.isin("", NULL_PARTITION_VALUE), value))


def percent_decode(text: Column) -> Column:
    """Decode the ``%XX`` escapes used in URIs and partition directory names."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
