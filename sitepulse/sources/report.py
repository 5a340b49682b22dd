"""Keys of the stored daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.schema import REPORT_KEYS


def report_keys(report: DataFrame, keys: tuple[str, ...] = REPORT_KEYS) -> DataFrame:
    """Distinct report keys; NULL is a value of its own, so equal keys with NULLs give one row."""
    return report.select(*keys).distinct()


def read_jdbc_by_date(spark: SparkSession, url: str, table: str, date_column: str, tasks: int = 16,
                      properties: dict | None = None) -> DataFrame:
    """A SQL table read by up to ``tasks`` tasks, each over its own range of dates; NULL dates are included."""
    reader = spark.read.format("jdbc").options(url=url, **(properties or {}))
    bounds = reader.option("query", f"SELECT MIN({date_column}) AS low, MAX({date_column}) AS high FROM {table}").load().first()
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **(properties or {}))
    if bounds[0] is not None and bounds[0] < bounds[1]:
        reader = reader.options(partitionColumn=date_column, lowerBound=bounds[0].isoformat(),
                                upperBound=bounds[1].isoformat(), numPartitions=tasks)
    return reader.load()


def jdbc_report_keys(spark: SparkSession, url: str, table: str, keys: tuple[str, ...] = REPORT_KEYS,
                     properties: dict | None = None, date_column: str = "traffic_date") -> DataFrame:
    """Distinct keys of a report kept in a SQL table; only the key columns are read."""
    return report_keys(read_jdbc_by_date(spark, url, table, date_column, properties=properties), keys)
