"""Helpers for accessing raw feed inputs and their schema and column mapping files."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quayload.functions.times import parse_utc_timestamp
from quayload.sources.declarations import load_schema
from quayload.storage import join_path

# UTC cutoff for the first load of feeds that are loaded twice a month.
MID_MONTH = "2025-03-15"

_DECLARATIONS_DIR = Path(__file__).resolve().parent / "declarations"


def input_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def split_at_mid_month(df: DataFrame, time_column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows before `MID_MONTH` and rows at or after it."""
    is_before_cutoff = col(time_column) < parse_utc_timestamp(MID_MONTH)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def schema_file(name: str) -> str:
    return f"file:{_DECLARATIONS_DIR.as_posix()}/{name}.schema.json"


def mapping_file(name: str) -> str:
    return f"file:{_DECLARATIONS_DIR.as_posix()}/{name}.mapping.json"


def load_declared_schema(spark: SparkSession, name: str) -> StructType:
    return load_schema(spark, schema_file(name))
