"""Partitions of a lake's catalog table, and where the table has them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def partition_spec(values: dict[str, object]) -> str:
    """``PARTITION (...)`` clause that names one partition; None stands for its NULL value."""
    return f"PARTITION ({', '.join(f'`{name}` = {sql_literal(value)}' for name, value in values.items())})"


def partition_locations(spark: SparkSession, table: str, folders: Iterable[str]) -> dict[str, str]:
    """Current location of each partition, named as in a folder path (``eventType=a/eventDate=b``).

    Partitions that the table lacks are added first, at that path below the table's own location.
    """
    unescape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    specs = {}
    for folder in folders:
        values = dict(part.split("=", 1) for part in folder.split("/"))
        specs[folder] = partition_spec({
            name: None if value == DEFAULT_PARTITION else unescape(value) for name, value in values.items()})
    if specs:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs.values())}")
    return {folder: spark.sql(f"DESCRIBE TABLE EXTENDED {table} {spec}").where("col_name = 'Location'").first()["data_type"]
            for folder, spec in specs.items()}
