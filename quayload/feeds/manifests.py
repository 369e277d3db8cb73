"""Cargo manifest feed: typed, deeply nested records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    col,
    lit,
)

from quayload.feeds.inputs import mapping_file, read_input
from quayload.feeds.workspace import Workspace
from quayload.operators.columns import map_columns
from quayload.operators.flatten import flatten
from quayload.sinks.csv_export import read_csv_export, write_csv
from quayload.sources.declarations import load_mapping

SCALAR_COLUMNS = (
    "manifest_id",
    "created_at",
    "sail_date",
    "declared_value",
    "gross_tons",
    "hazardous",
    "notes",
)


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per manifest, with the carrier struct flattened into top-level columns."""
    manifests = read_input(spark, data_dir, "manifests")
    return flatten(
        manifests.select("manifest_id", "carrier", "sail_date"), arrays=False
    )


def explode_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode to one row per stowage slot. A manifest or deck with no slots still yields a row."""
    manifests = read_input(spark, data_dir, "manifests")
    return flatten(manifests.select("manifest_id", "stowage", "sail_date"))


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully flatten manifests to one row per combination of leg charge, seal and stowage slot."""
    return flatten(read_input(spark, data_dir, "manifests"))


def map_carrier_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the carrier columns using a mapping file that swaps two of the names."""
    carriers = flatten(
        read_input(spark, data_dir, "manifests").select("manifest_id", "carrier")
    )
    return map_columns(carriers, load_mapping(spark, mapping_file("carrier")))


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scalar columns as CSV and read the exported files back."""
    manifests = read_input(spark, data_dir, "manifests").select(*SCALAR_COLUMNS)
    export_dir = Workspace.new(spark).path("export")
    write_csv(manifests, export_dir)
    return read_csv_export(spark, export_dir, manifests.schema)


def summarize_manifests(manifests: DataFrame) -> DataFrame:
    """Return each manifest's scalar columns, carrier city, leg count and seal count."""
    return manifests.select(
        *SCALAR_COLUMNS,
        col("carrier.office.city").alias("office_city"),
        array_size("legs").alias("leg_count"),
        array_size("seals").alias("seal_count"),
    )


def sum_manifest_charges(manifests: DataFrame) -> DataFrame:
    """Return each manifest with its exact charge total, which is null if it has no amounts."""
    money_type = "decimal(38,2)"

    def add_ignoring_nulls(total: Column, amount: Column) -> Column:
        return coalesce(total + amount, total, amount).cast(money_type)

    charges = F.flatten(array_compact(col("legs.charges")))
    return manifests.select(
        "manifest_id",
        "created_at",
        "sail_date",
        "declared_value",
        "notes",
        col("carrier.code").alias("carrier_code"),
        aggregate(
            charges["amount"], lit(None).cast(money_type), add_ignoring_nulls
        ).alias("charge_total"),
    )
