"""Reading the named Parquet tables of a warehouse root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a DataFrame; the schema comes from the files."""
    return spark.read.parquet(table_path(root, name))


def ui_lake(spark: SparkSession, root: str) -> DataFrame:
    """Organised UI events: the 17 event fields and the source ``batch_id``."""
    return read_table(spark, root, "ui_lake")


def ui_landed(spark: SparkSession, root: str) -> DataFrame:
    """Decoded UI events still in landing batches."""
    return read_table(spark, root, "ui_landed")


def landing_batches(spark: SparkSession, root: str) -> DataFrame:
    """Registry of landing batches: id, stream, write time and commit marker."""
    return read_table(spark, root, "landing_batches")


def order_landed(spark: SparkSession, root: str) -> DataFrame:
    """Order records in landing batches."""
    return read_table(spark, root, "order_landed")


def traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily traffic report."""
    return read_table(spark, root, "traffic_report")


def ui_messages(spark: SparkSession, root: str) -> DataFrame:
    """Raw stream records with their topic, partition, offset and arrival time."""
    return read_table(spark, root, "ui_messages")
