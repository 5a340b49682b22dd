"""Rollups and rates derived from the daily traffic metrics.

Sums of daily sums equal sums over the deduplicated rows of the whole period
(deduplicated rows are equal in ``timestamp``, so they never span two days),
so weekly, monthly and all-time figures aggregate the event rows once with a
coarser key instead of re-aggregating a daily table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.functions.dates import month_start, week_start
from sitepulse.operators.metrics import (
    DAILY_KEYS, TRAFFIC_METRICS, Metric, ReportSpec, app_id, build_report, site_id,
)
from sitepulse.plans.sql import daily_traffic_sql, int_id_sql, weighted_sum_sql
from sitepulse.plans.traffic import daily_traffic
from sitepulse.sources import tables

METRIC_NAMES = [m.name for m in TRAFFIC_METRICS]


def weekly_traffic(events: DataFrame) -> DataFrame:
    """The five metrics per application, site and week starting Monday."""
    spec = ReportSpec(
        (("application_id", app_id), ("site_id", site_id),
         ("week_start", lambda: week_start("timestamp"))),
        TRAFFIC_METRICS,
    )
    return build_report(events, spec).select("application_id", "site_id", "week_start", *METRIC_NAMES)


def monthly_traffic(events: DataFrame) -> DataFrame:
    """Monthly sessions and donations per (site, app), per site and overall.

    The month-level rows (level 0) come from one aggregation of the events;
    levels 1 and 2 are grouping sets over that small result.
    """
    spec = ReportSpec(
        (("site_id", site_id), ("application_id", app_id),
         ("month", lambda: month_start("timestamp"))),
        TRAFFIC_METRICS,
    )
    level0 = build_report(events, spec).select("site_id", "application_id", "month",
                                               "session_count", "donation_count")
    rolled = level0.groupingSets(
        [["site_id", "application_id", "month"], ["site_id", "month"], ["month"]],
        "site_id", "application_id", "month",
    ).agg(
        (F.grouping("site_id") + F.grouping("application_id")).cast("int").alias("grouping_level"),
        F.sum("session_count").cast("long").alias("session_count"),
        F.sum("donation_count").cast("long").alias("donation_count"),
    )
    return rolled.select("grouping_level", "site_id", "application_id", "month",
                         "session_count", "donation_count")


def top_sites(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sites with most sessions per day, across applications.

    Ties go to the smaller site id. The rank filter lets Spark insert a
    partial per-day limit before the shuffle, so each task sends at most
    ``k`` rows per day however many sites there are.
    """
    # Summing the per-application daily sums equals one sum per (day, site).
    spec = ReportSpec((("traffic_date", lambda: F.col("timestamp")), ("site_id", site_id)),
                      (TRAFFIC_METRICS[0],))
    per_site = build_report(events, spec).where(
        F.col("traffic_date").isNotNull() & F.col("site_id").isNotNull()
        & F.col("session_count").isNotNull()
    )
    w = Window.partitionBy("traffic_date").orderBy(F.col("session_count").desc(), F.col("site_id").asc())
    ranked = per_site.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("traffic_date", "rank", "site_id", "session_count")


def donation_conversion(events: DataFrame) -> DataFrame:
    """Donations per session for every site-day with sessions."""
    daily = daily_traffic(events)
    return daily.where(F.col("session_count") > 0).select(
        "application_id", "site_id", "traffic_date", "session_count", "donation_count",
        (F.coalesce(F.col("donation_count"), F.lit(0)).cast("double")
         / F.col("session_count").cast("double")).alias("donation_rate"),
    )


def registration_confirmation(events: DataFrame) -> DataFrame:
    """Confirmed share of registrations per application and site over the whole lake."""
    spec = ReportSpec(
        DAILY_KEYS[:2],
        (Metric("registrations", "Registration"), Metric("confirmed", "RegistrationConfirmed")),
    )
    totals = build_report(events, spec).where(
        F.col("registrations").isNotNull() | F.col("confirmed").isNotNull()
    )
    rate = F.when(
        F.col("registrations") > 0,
        F.coalesce(F.col("confirmed"), F.lit(0)).cast("double") / F.col("registrations").cast("double"),
    )
    return totals.select("application_id", "site_id", "registrations", "confirmed",
                         rate.alias("confirmation_rate"))


def site_funnel(events: DataFrame) -> DataFrame:
    """The traffic funnel per application and site over the whole lake.

    Totals of the five metrics (one aggregation of the events, as for the
    daily report) and each later step's share of sessions; confirmations are
    also given as a share of registrations. A share is NULL when its base is
    NULL or not above 0.
    """
    spec = ReportSpec(DAILY_KEYS[:2], TRAFFIC_METRICS)
    totals = build_report(events, spec)

    def share(num: str, den: str):
        return F.when(F.col(den) > 0, F.coalesce(F.col(num), F.lit(0)).cast("double") / F.col(den).cast("double"))

    return totals.select(
        "application_id", "site_id", *METRIC_NAMES,
        share("tab_session_count", "session_count").alias("tab_session_share"),
        share("donation_count", "session_count").alias("donation_share"),
        share("registration_count", "session_count").alias("registration_share"),
        share("confirmed_registration_count", "registration_count").alias("confirmation_share"),
    )


def site_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    """Per application and site: traffic totals and step shares over the whole lake."""
    return site_funnel(tables.ui_lake(spark, root))


def weekly_traffic_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekly traffic metrics over the whole lake."""
    return weekly_traffic(tables.ui_lake(spark, root))


def monthly_traffic_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sessions and donations at three grouping levels."""
    return monthly_traffic(tables.ui_lake(spark, root))


def top_sites_by_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """Top ten sites by sessions for each day."""
    return top_sites(tables.ui_lake(spark, root))


def donation_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of sessions that led to a donation, per site-day."""
    return donation_conversion(tables.ui_lake(spark, root))


def registration_confirmation_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed share of registrations per site and application."""
    return registration_confirmation(tables.ui_lake(spark, root))


_ALL_DAYS = daily_traffic_sql()

WEEKLY_TRAFFIC_ROLLUP_SQL = (
    "SELECT application_id, site_id, CAST(date_trunc('week', traffic_date) AS DATE) AS week_start, "
    + ", ".join(f"CAST(SUM({m}) AS BIGINT) AS {m}" for m in METRIC_NAMES)
    + f" FROM ({_ALL_DAYS}) d GROUP BY 1, 2, 3"
)

MONTHLY_TRAFFIC_ROLLUP_SQL = (
    "SELECT CAST(GROUPING(site_id) + GROUPING(application_id) AS INTEGER) AS grouping_level, "
    "site_id, application_id, month, CAST(SUM(session_count) AS BIGINT) AS session_count, "
    "CAST(SUM(donation_count) AS BIGINT) AS donation_count FROM ("
    "SELECT site_id, application_id, CAST(date_trunc('month', traffic_date) AS DATE) AS month, "
    f"session_count, donation_count FROM ({_ALL_DAYS}) d) m "
    "GROUP BY GROUPING SETS ((site_id, application_id, month), (site_id, month), (month))"
)

TOP_SITES_BY_SESSIONS_SQL = (
    "SELECT traffic_date, CAST(rnk AS INTEGER) AS rank, site_id, session_count FROM ("
    "SELECT traffic_date, site_id, session_count, ROW_NUMBER() OVER ("
    "PARTITION BY traffic_date ORDER BY session_count DESC, site_id ASC) AS rnk FROM ("
    f"SELECT \"timestamp\" AS traffic_date, {int_id_sql('site')} AS site_id, "
    f"{weighted_sum_sql('MainEntry', 'session_count')} FROM ui_lake WHERE event = 'MainEntry' "
    "GROUP BY 1, 2) s WHERE traffic_date IS NOT NULL AND site_id IS NOT NULL "
    "AND session_count IS NOT NULL) r WHERE rnk <= 10"
)

DONATION_CONVERSION_SQL = (
    "SELECT application_id, site_id, traffic_date, session_count, donation_count, "
    "CAST(COALESCE(donation_count, 0) AS DOUBLE) / session_count AS donation_rate "
    f"FROM ({_ALL_DAYS}) d WHERE session_count > 0"
)

REGISTRATION_CONFIRMATION_RATE_SQL = (
    "SELECT application_id, site_id, registrations, confirmed, "
    "CASE WHEN registrations > 0 THEN CAST(COALESCE(confirmed, 0) AS DOUBLE) / registrations END "
    "AS confirmation_rate FROM (SELECT application_id, site_id, "
    "CAST(SUM(registration_count) AS BIGINT) AS registrations, "
    "CAST(SUM(confirmed_registration_count) AS BIGINT) AS confirmed "
    f"FROM ({_ALL_DAYS}) d GROUP BY 1, 2) t "
    "WHERE registrations IS NOT NULL OR confirmed IS NOT NULL"
)

SITE_FUNNEL_SQL = (
    "SELECT application_id, site_id, session_count, tab_session_count, donation_count, registration_count, "
    "confirmed_registration_count, "
    "CASE WHEN session_count > 0 THEN CAST(COALESCE(tab_session_count, 0) AS DOUBLE) / session_count END "
    "AS tab_session_share, "
    "CASE WHEN session_count > 0 THEN CAST(COALESCE(donation_count, 0) AS DOUBLE) / session_count END "
    "AS donation_share, "
    "CASE WHEN session_count > 0 THEN CAST(COALESCE(registration_count, 0) AS DOUBLE) / session_count END "
    "AS registration_share, "
    "CASE WHEN registration_count > 0 THEN CAST(COALESCE(confirmed_registration_count, 0) AS DOUBLE) "
    "/ registration_count END AS confirmation_share FROM (SELECT application_id, site_id, "
    + ", ".join(f"CAST(SUM({m}) AS BIGINT) AS {m}" for m in METRIC_NAMES)
    + f" FROM ({_ALL_DAYS}) d GROUP BY 1, 2) t"
)
