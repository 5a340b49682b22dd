"""Ad, link and third-party click reports.

Each is a daily report of weighted, deduplicated event counts with extra keys
(placement, ad or origin code), built by the same metric builder as the
traffic report. The two-day reports produce new rows for ``as_of`` and the day
before, ready to be upserted into their tables by key with
:func:`sitepulse.sinks.report.upsert_partitioned`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators.metrics import (
    DAILY_KEYS, Metric, ReportSpec, ad_rotation_spec, ad_traffic_spec, as_report_rows, build_report,
    origin_clicks_spec, raw, window_days,
)
from sitepulse.plans.sql import EVENT_COLUMNS_SQL, int_id_sql, weighted_sum_sql
from sitepulse.sources import tables

DEFAULT_AS_OF = "2024-03-29"

AD_TRAFFIC_COLUMNS = ("application_id", "site_id", "content_ad_placement_id", "impression_count",
                      "click_count", "record_type_id", "traffic_date")
AD_TRAFFIC_KEYS = ("application_id", "site_id", "content_ad_placement_id", "traffic_date")
ORIGIN_CLICK_COLUMNS = ("application_id", "site_id", "click_count", "record_type_id", "origin_code",
                        "traffic_date")
ORIGIN_CLICK_KEYS = ("application_id", "site_id", "origin_code", "traffic_date")
AD_ROTATION_COLUMNS = ("application_id", "site_id", "placement_id", "ad_id", "impression_count",
                       "click_count", "record_type_id", "traffic_date")
AD_ROTATION_KEYS = ("application_id", "site_id", "placement_id", "ad_id", "traffic_date")


def ad_traffic(events: DataFrame, as_of=DEFAULT_AS_OF, click_type: str = "AdClick") -> DataFrame:
    """Impressions and clicks per placement for ``as_of`` and the day before."""
    agg = build_report(events, ad_traffic_spec(click_type), window_days(as_of))
    return as_report_rows(agg, AD_TRAFFIC_COLUMNS)


def links_followed(events: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Followed links per origin code for ``as_of`` and the day before."""
    agg = build_report(events, origin_clicks_spec("LinkFollowed"), window_days(as_of))
    return as_report_rows(agg, ORIGIN_CLICK_COLUMNS)


def third_party_clicks(events: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Third-party clicks per origin code for ``as_of`` and the day before."""
    agg = build_report(events, origin_clicks_spec("ThirdPartyClick"), window_days(as_of))
    return as_report_rows(agg, ORIGIN_CLICK_COLUMNS)


def ad_rotation(events: DataFrame, as_of=DEFAULT_AS_OF, click_type: str = "AdClick") -> DataFrame:
    """Impressions and clicks per ad within each placement for ``as_of`` and the day before."""
    agg = build_report(events, ad_rotation_spec(click_type), window_days(as_of))
    return as_report_rows(agg, AD_ROTATION_COLUMNS)


def click_through_rate(events: DataFrame, click_type: str = "AdClick") -> DataFrame:
    """Clicks per impression by placement, site, application and day, all days."""
    spec = ReportSpec(
        DAILY_KEYS + (("placement_id", raw("placementId")),),
        (Metric("impressions", "AdImpression"), Metric("clicks", click_type)),
    )
    agg = build_report(events, spec)
    ctr = F.when(
        (F.col("impressions") > 0) & F.col("clicks").isNotNull(),
        F.col("clicks").cast("double") / F.col("impressions").cast("double"),
    )
    return agg.select("application_id", "site_id", "placement_id", "traffic_date", "impressions",
                      "clicks", ctr.alias("ctr"))


def upsert_report_table(spark: SparkSession, new: DataFrame, path: str, keys, touched=None) -> None:
    """Upsert two-day ad or link report rows into their date-partitioned table by key.

    NULL key parts match NULL, values are replaced, nothing is deleted, and a
    rerun with the same rows leaves the table unchanged. ``touched`` lists the
    days of ``new`` when they are known.
    """
    from sitepulse.sinks.report import upsert_partitioned

    upsert_partitioned(spark, new, path, keys=tuple(keys), schema=None, touched=touched, check_unique=False)


# The scheduled reports: how each is built, its key and the event types it reads.
AD_REPORTS = {
    "daily_ad_traffic": (ad_traffic, AD_TRAFFIC_KEYS, ("AdImpression", "AdClick")),
    "daily_links_followed": (links_followed, ORIGIN_CLICK_KEYS, ("LinkFollowed",)),
    "daily_third_party_clicks": (third_party_clicks, ORIGIN_CLICK_KEYS, ("ThirdPartyClick",)),
    "daily_ad_rotation": (ad_rotation, AD_ROTATION_KEYS, ("AdImpression", "AdClick")),
}


def refresh_ad_reports(spark: SparkSession, lake_root: str, as_of, reports_root: str | None = None,
                       jdbc_url: str | None = None) -> None:
    """Refresh the four stored ad and link reports for ``as_of`` and the day before.

    Only those days' partitions of the event types concerned are read. The
    tables lie under ``reports_root``, or carry the reports' names in the SQL
    database at ``jdbc_url``.
    """
    from sitepulse.sinks.report import upsert_jdbc
    from sitepulse.sources.lake import read_partitions

    days = window_days(as_of)
    for name, (build, keys, types) in AD_REPORTS.items():
        new = build(read_partitions(spark, lake_root, [(t, d) for t in types for d in days]), as_of)
        if jdbc_url:
            upsert_jdbc(spark, new, jdbc_url, name, keys, new.schema)
        else:
            upsert_report_table(spark, new, f"{reports_root.rstrip('/')}/{name}", keys, days)


def read_ad_reports(spark: SparkSession, reports_root: str) -> DataFrame:
    """All rows of the four stored reports in one shape; columns that a report lacks are NULL."""
    columns = {"application_id": "int", "site_id": "int", "placement_id": "int", "ad_id": "int",
               "origin_code": "string", "traffic_date": "date", "impression_count": "long", "click_count": "long",
               "record_type_id": "int"}
    parts = []
    for name in AD_REPORTS:
        rows = spark.read.parquet(f"{reports_root.rstrip('/')}/{name}").withColumnRenamed(
            "content_ad_placement_id", "placement_id")
        parts.append(rows.select(F.lit(name).alias("report"), *[
            (F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()]))
    return reduce(DataFrame.unionByName, parts)


def daily_ad_traffic_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Two-day impressions and clicks per placement, as rows for the ad traffic table."""
    return ad_traffic(tables.ui_lake(spark, root), as_of)


def daily_links_followed_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Two-day followed links per origin code."""
    return links_followed(tables.ui_lake(spark, root), as_of)


def daily_third_party_clicks_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Two-day third-party clicks per origin code."""
    return third_party_clicks(tables.ui_lake(spark, root), as_of)


def daily_ad_rotation_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Two-day impressions and clicks per ad within each placement."""
    return ad_rotation(tables.ui_lake(spark, root), as_of)


def ad_click_through_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Click-through rate per placement, site, application and day over the whole lake."""
    return click_through_rate(tables.ui_lake(spark, root))


_TWO_DAYS = "\"timestamp\" IN (DATE '2024-03-28', DATE '2024-03-29')"
_AD_TYPES = "'AdImpression', 'AdClick'"


def _distinct(types: str, where: str = "TRUE") -> str:
    return f"(SELECT DISTINCT {EVENT_COLUMNS_SQL} FROM ui_lake WHERE event IN ({types}) AND {where}) d"


DAILY_AD_TRAFFIC_SQL = (
    f"SELECT {int_id_sql('app')} AS application_id, {int_id_sql('site')} AS site_id, "
    "\"placementId\" AS content_ad_placement_id, "
    f"{weighted_sum_sql('AdImpression', 'impression_count')}, {weighted_sum_sql('AdClick', 'click_count')}, "
    "CAST(1 AS INTEGER) AS record_type_id, \"timestamp\" AS traffic_date "
    f"FROM {_distinct(_AD_TYPES, _TWO_DAYS)} "
    "GROUP BY 1, 2, 3, 7"
)


def _origin_sql(event_type: str) -> str:
    return (
        f"SELECT {int_id_sql('app')} AS application_id, {int_id_sql('site')} AS site_id, "
        f"{weighted_sum_sql(event_type, 'click_count')}, CAST(1 AS INTEGER) AS record_type_id, "
        "code AS origin_code, \"timestamp\" AS traffic_date "
        f"FROM {_distinct(f"'{event_type}'", _TWO_DAYS)} GROUP BY 1, 2, 5, 6"
    )


DAILY_LINKS_FOLLOWED_SQL = _origin_sql("LinkFollowed")
DAILY_THIRD_PARTY_CLICKS_SQL = _origin_sql("ThirdPartyClick")

DAILY_AD_ROTATION_SQL = (
    f"SELECT {int_id_sql('app')} AS application_id, {int_id_sql('site')} AS site_id, "
    "\"placementId\" AS placement_id, \"adId\" AS ad_id, "
    f"{weighted_sum_sql('AdImpression', 'impression_count')}, {weighted_sum_sql('AdClick', 'click_count')}, "
    "CAST(1 AS INTEGER) AS record_type_id, \"timestamp\" AS traffic_date "
    f"FROM {_distinct(_AD_TYPES, _TWO_DAYS)} "
    "GROUP BY 1, 2, 3, 4, 8"
)

AD_CLICK_THROUGH_RATE_SQL = (
    "SELECT application_id, site_id, placement_id, traffic_date, impressions, clicks, "
    "CASE WHEN impressions > 0 AND clicks IS NOT NULL THEN CAST(clicks AS DOUBLE) / impressions END AS ctr "
    f"FROM (SELECT {int_id_sql('app')} AS application_id, {int_id_sql('site')} AS site_id, "
    "\"placementId\" AS placement_id, \"timestamp\" AS traffic_date, "
    f"{weighted_sum_sql('AdImpression', 'impressions')}, {weighted_sum_sql('AdClick', 'clicks')} "
    f"FROM {_distinct(_AD_TYPES)} "
    "GROUP BY 1, 2, 3, 4) t"
)
