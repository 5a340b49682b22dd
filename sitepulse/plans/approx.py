"""Approximate summaries of the lake with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.ids import parse_int_id
from sitepulse.sources import tables


def daily_unique_visitors(events: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct non-null uuids per site and day.

    By default the count is exact: Spark plans a distinct count as two
    aggregations, first on (site, day, uuid) with map-side combining, then a
    count per (site, day), so no group's uuids are ever held together and a
    hot site only spreads over more shuffle partitions. That keeps every
    row's error at zero, which a sketch cannot promise for small groups.
    With ``rsd`` set, HyperLogLog++ sketches are used instead: one fixed-size
    sketch per group and task, for dashboards over very large groups.
    """
    keys = [parse_int_id("site").alias("site_id"), F.col("timestamp").alias("traffic_date")]
    if rsd is None:
        value = F.count_distinct("uuid")
    else:
        value = F.approx_count_distinct("uuid", rsd)
    return events.groupBy(*keys).agg(value.cast("double").alias("visitors"))


def top_referers(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Referers carrying at least ``share`` of the rows that have a referer.

    Counts are exact: per-referer partial counts combine map-side, so the
    shuffle carries one row per distinct referer and task. The total number
    of referred rows is one aggregated value, passed on as a literal.
    """
    referred = events.where(F.col("referer").isNotNull()).select("referer")
    total = referred.count()
    counts = referred.groupBy("referer").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(share * total)).select(
        "referer", F.col("n").cast("double").alias("est_rows")
    )


def approx_daily_unique_visitors_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct event ids per site and day over the whole lake."""
    return daily_unique_visitors(tables.ui_lake(spark, root))


def approx_top_referers_job(spark: SparkSession, root: str) -> DataFrame:
    """Referers carrying at least 1% of the referred lake rows."""
    return top_referers(tables.ui_lake(spark, root))
