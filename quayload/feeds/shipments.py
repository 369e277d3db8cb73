"""Shipment feed: headerless CSV files that may duplicate or correct earlier files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct

from quayload.feeds.inputs import (
    load_declared_schema,
    split_at_mid_month,
    read_input,
    schema_file,
)
from quayload.feeds.scans import PARCEL_SCANS, read_records
from quayload.feeds.workspace import Workspace
from quayload.operators.columns import clean_columns
from quayload.operators.lines import parse_lines
from quayload.plans.topics import TopicTable
from quayload.session import run_in_parallel
from quayload.sinks.keyed import KeyedTable
from quayload.sinks.ledger import LedgeredTable
from quayload.sinks.quarantine import write_or_quarantine

SHIPMENT_JOB = {
    "source_system": "file",
    "src_sys_format": "csv",
    "table_schema": schema_file("shipment"),
}


def quarantine_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows that match the schema and return quarantined rows with their source and reason."""
    workspace = Workspace.new(spark)
    files = read_input(spark, data_dir, "shipment_files")
    shipments = workspace.table("shipments")
    quarantine = workspace.table("quarantine")
    write_or_quarantine(
        files,
        load_declared_schema(spark, "shipment"),
        shipments,
        quarantine,
        workspace.run_id,
    )
    return quarantine.read(spark)


def skip_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two batches, skipping files whose content was already loaded, and return the ledger."""
    workspace = Workspace.new(spark)
    schema = load_declared_schema(spark, "shipment")
    target = LedgeredTable(
        workspace.table("shipments"), workspace.table("ledger"), schema
    )
    for batch in split_at_mid_month(
        read_input(spark, data_dir, "shipment_files"), "arrived_at"
    ):
        target.load(batch)
    return target.ledger.read(spark).select(
        "file_id", "decision", "first_file_id", "landed_rows"
    )


def upsert_shipment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches, keeping the last line of the most recent file for each shipment."""
    order_by = ["arrived_at", "file_id", "line_no"]
    shipments = KeyedTable(
        Workspace.new(spark).table("shipments"), ["ship_ref"], newest_by=order_by
    )
    schema = load_declared_schema(spark, "shipment")
    for batch in split_at_mid_month(
        read_input(spark, data_dir, "shipment_files"), "arrived_at"
    ):
        parsed_df = clean_columns(
            parse_lines(batch, schema).select("record.*", *order_by)
        )
        shipments.upsert(parsed_df.filter(_is_shipment_row()))
    return shipments.read(spark).drop("arrived_at", "line_no")


def shipment_tracking_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load shipments and parcel scans, then join the two tables into a tracking table."""
    workspace = Workspace.new(spark)
    shipments = workspace.table("shipments")
    tracking = workspace.table("tracking")
    scans = TopicTable(
        workspace.table("scans"), load_declared_schema(spark, "scan"), keep_offsets=True
    )
    files = read_input(spark, data_dir, "shipment_files")
    lines = parse_lines(files, load_declared_schema(spark, "shipment"))
    load_tasks = [
        partial(shipments.write, clean_columns(lines.select("record.*"))),
        partial(scans.rebuild, read_records(spark, data_dir, PARCEL_SCANS)),
    ]
    run_in_parallel(spark, load_tasks)
    tracking.write(track_shipments(shipments.read(spark), scans.table.read(spark)))
    return tracking.read(spark)


def track_shipments(shipments: DataFrame, scans: DataFrame) -> DataFrame:
    """Return one row per shipment found in either table, with its row counts and latest scan.

    Both sides are aggregated to one row per shipment before the join to avoid fan-out on hot keys.
    """
    valid_shipments = shipments.filter(_is_shipment_row())
    shipment_counts = valid_shipments.groupBy("ship_ref").agg(
        count("*").alias("file_rows")
    )
    scan_stats = (
        scans.filter(col("ship_ref").isNotNull())
        .groupBy("ship_ref")
        .agg(
            count("*").alias("scan_rows"),
            F.max(
                struct("scanned_at", "msg_offset", "msg_partition", "scantype")
            ).alias("last"),
            bool_or("damaged").alias("ever_damaged"),
        )
    )
    return shipment_counts.join(scan_stats, "ship_ref", "full").select(
        "ship_ref",
        coalesce("file_rows", lit(0)).alias("file_rows"),
        coalesce("scan_rows", lit(0)).alias("scan_rows"),
        col("last.scantype").alias("last_scantype"),
        col("last.scanned_at").alias("last_scanned_at"),
        coalesce("ever_damaged", lit(False)).alias("ever_damaged"),
    )


def _is_shipment_row() -> Column:
    """Return a predicate that is false for header rows and null when ``ship_ref`` is null."""
    return col("ship_ref") != "Ship Ref"
