"""Booking feed: one nested JSON document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    map_keys,
    posexplode_outer,
)

from quayload.feeds.depots import FILE_ID_PATTERN
from quayload.feeds.inputs import (
    load_declared_schema,
    mapping_file,
    read_input,
    schema_file,
)
from quayload.feeds.workspace import Workspace
from quayload.operators.columns import clean_columns, union_with_label
from quayload.operators.documents import audit_documents, parse_documents
from quayload.operators.flatten import flatten
from quayload.sinks.family import child_table, write_parent_and_children
from quayload.sinks.table import Table
from quayload.sources.files import FileSource

BOOKING_JOB = {
    "source_system": "file",
    "src_sys_format": "json",
    "table_schema": schema_file("booking"),
    "column_mapping_path": mapping_file("booking"),
}


def audit_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's parse status and the number of rows that flattening would produce."""
    files = read_input(spark, data_dir, "booking_files").select(
        "file_id", "file_content"
    )
    audit = audit_documents(
        files, "file_content", load_declared_schema(spark, "booking")
    )
    return audit.withColumnsRenamed(
        {"state": "file_state", "record_count": "booking_count"}
    )


def flatten_keeping_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten to one row per booking and parcel, without exploding tags or attributes."""
    parcels = clean_columns(flatten(_read_bookings(spark, data_dir), exclude=["tags"]))
    return parcels.select(
        "booking_ref",
        "sender_account",
        "parcels_sku",
        "parcels_qty",
        array_size("tags").alias("tag_count"),
        array_size(map_keys("attrs")).alias("attr_count"),
        col("attrs")["channel"].alias("channel"),
    )


def booking_value_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per parseable booking, then aggregate the table by priority."""
    bookings = _read_bookings(spark, data_dir, keep_broken=False)
    table = Workspace.new(spark).table("bookings")
    table.write(clean_columns(flatten(bookings, arrays=False)))
    return aggregate_value_by_priority(table.read(spark))


def aggregate_value_by_priority(bookings: DataFrame) -> DataFrame:
    """Count bookings and parcels per priority, and sum the exact value of the priced parcels."""
    parcels = bookings.select(
        "priority", posexplode_outer("parcels").alias("position", "parcel")
    )
    value = col("parcel.qty") * col("parcel.price")
    return parcels.groupBy("priority").agg(
        count_if(coalesce("position", lit(0)) == 0).alias("booking_count"),
        count("parcel").alias("parcel_count"),
        F.sum(value).cast("decimal(38,2)").alias("total_value"),
    )


def land_with_child_tables(
    spark: SparkSession, inbox: str, table: Table, load_id: str
) -> None:
    """Write one row per booking, plus parcel and tag child tables keyed by file and position."""
    source = FileSource(
        inbox,
        "json",
        load_declared_schema(spark, "booking"),
        name_columns={"file_id": FILE_ID_PATTERN},
        number_column="booking_no",
    )
    bookings = source.read(spark).withColumn("file_id", col("file_id").cast("bigint"))
    write_parent_and_children(bookings, ["file_id", "booking_no"], table, load_id)


def union_parent_and_child_tables(spark: SparkSession, table: Table) -> DataFrame:
    """Union a booking table with its child tables, labeling each row with its ``table_name``."""
    columns_by_table = {
        "bookings": ["0 AS element_no", "booking_ref", "sender_account"],
        "parcels": ["parcels_no AS element_no", "sku", "qty", "price"],
        "tags": ["tags_no AS element_no", "tags_value AS tag"],
    }
    dfs_by_table = {}
    for name, columns in columns_by_table.items():
        source_table = table if name == "bookings" else child_table(table, name)
        dfs_by_table[name] = source_table.read(spark).selectExpr(
            "file_id", "booking_no", *columns
        )
    return union_with_label("table_name", dfs_by_table)


def _read_bookings(
    spark: SparkSession, data_dir: str, keep_broken: bool = True
) -> DataFrame:
    files = read_input(spark, data_dir, "booking_files").select("file_content")
    schema = load_declared_schema(spark, "booking")
    return parse_documents(files, "file_content", schema, keep_broken=keep_broken)
