"""Tolerant reads of named lake partitions (event type, day)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.schema import LANDED_SCHEMA, LAKE_SCHEMA
from sitepulse.sources.landing import path_exists


def _as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def select_partitions(lake: DataFrame, pairs: Iterable[tuple[str, str | dt.date]]) -> DataFrame:
    """Rows of a lake DataFrame whose (event, timestamp) is one of ``pairs``.

    Event names match exactly. Pairs naming no data add nothing. The predicate
    is a disjunction of equalities on the partition values, so on a lake
    partitioned by ``eventType``/``eventDate`` it becomes a partition filter
    and on a flat table a pushed-down Parquet filter.
    """
    conds = [
        (F.col("event") == F.lit(t)) & (F.col("timestamp") == F.lit(_as_date(d)))
        for t, d in pairs
    ]
    if not conds:
        return lake.where(F.lit(False)).select(*LANDED_SCHEMA.fieldNames())
    cond = reduce(lambda a, b: a | b, conds)
    return lake.where(cond).select(*LANDED_SCHEMA.fieldNames())


def read_partitions(spark: SparkSession, lake_root: str,
                    pairs: Iterable[tuple[str, str | dt.date]]) -> DataFrame:
    """Read named partitions of a lake folder laid out as
    ``eventType=<t>/eventDate=<d>``, skipping those that do not exist.

    Characters that a folder name cannot hold are escaped as Spark writes them.
    The existence check is one metadata call per named partition. With no
    existing partition, the result is empty with the 18 landed columns.
    """
    escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    paths = []
    for t, d in pairs:
        p = f"{lake_root.rstrip('/')}/eventType={escape(t)}/eventDate={_as_date(d).isoformat()}"
        if path_exists(spark, p):
            paths.append(p)
    if not paths:
        return spark.createDataFrame([], LANDED_SCHEMA)
    return (
        spark.read.schema(LAKE_SCHEMA).option("basePath", lake_root).parquet(*paths)
        .select(*LANDED_SCHEMA.fieldNames())
    )


def read_table_partitions(spark: SparkSession, table: str, pairs: Iterable[tuple[str, str | dt.date]]) -> DataFrame:
    """Read named partitions of a lake's catalog table, wherever the catalog has them; missing ones add nothing."""
    conds = [(F.col("eventType") == F.lit(t)) & (F.col("eventDate") == F.lit(_as_date(d))) for t, d in pairs]
    return spark.table(table).where(reduce(lambda a, b: a | b, conds, F.lit(False))).select(*LANDED_SCHEMA.fieldNames())
