"""Daily traffic report jobs over the event lake.

The report answers: per site, application and day, how many sessions, tab
sessions, donations, registrations and confirmed registrations were there?
Sessions count every ``MainEntry`` row; the other four metrics count distinct
whole rows. Each metric is ``sum(count)`` and is NULL, not 0, when a key has
no value for it. Site and application ids are read as integers after the
deduplication, so ``"20"`` and ``"020"`` land on one report key.

Each ``*_job(spark, root)`` reads the warehouse tables under ``root``; the
transforms beside them take DataFrames. ``*_SQL`` constants state the same
results in DuckDB SQL over tables registered under their names, as a check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators.align import align_on_keys
from sitepulse.operators.dedup import dedup_events
from sitepulse.operators.merge import upsert_actions
from sitepulse.operators.metrics import (
    DAILY_TRAFFIC, TRAFFIC_METRICS, Metric, as_report_rows, build_report, metric_table,
    window_days,
)
from sitepulse.plans.sql import (
    EVENT_COLUMNS_SQL, daily_traffic_sql, int_id_sql, weighted_sum_sql,
)
from sitepulse.schema import REPORT_COLUMNS, REPORT_KEYS, TYPE_COLUMNS
from sitepulse.sources import tables
from sitepulse.sources.lake import select_partitions
from sitepulse.sources.landing import committed_batch_scan
from sitepulse.sources.report import report_keys

DEFAULT_AS_OF = "2024-03-29"


# --------------------------------------------------------------------------
# Transforms
# --------------------------------------------------------------------------

def daily_traffic(events: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    """The five daily metrics as report rows (``record_type_id`` 1)."""
    return as_report_rows(build_report(events, DAILY_TRAFFIC, days), REPORT_COLUMNS)


def recent_traffic(events: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF,
                   lookback_days: int = 1) -> DataFrame:
    """Report rows for ``as_of`` and the ``lookback_days`` days before it."""
    return daily_traffic(events, window_days(as_of, lookback_days))


def metric_by_name(name: str) -> Metric:
    return next(m for m in TRAFFIC_METRICS if m.name == name)


def aligned_metrics(events: DataFrame) -> DataFrame:
    """The five per-metric daily tables aligned on site, application and day."""
    keys = ["site_id", "application_id", "traffic_date"]
    parts = [metric_table(events, m) for m in TRAFFIC_METRICS]
    return align_on_keys(parts, keys).select(*keys, *[m.name for m in TRAFFIC_METRICS])


def type_view(events: DataFrame, event_type: str) -> DataFrame:
    """Events of one type by exact name, with the columns the type declares."""
    cols = TYPE_COLUMNS.get(event_type)
    if cols is None:
        raise ValueError(f"unknown event type {event_type!r}; known: {sorted(TYPE_COLUMNS)}")
    cond = F.col("event") == F.lit(event_type)
    if "eventType" in events.columns:
        cond = (F.col("eventType") == F.lit(event_type)) & cond
    return events.where(cond).select(*cols)


# --------------------------------------------------------------------------
# Jobs over a warehouse root
# --------------------------------------------------------------------------

def _metric_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return metric_table(tables.ui_lake(spark, root), metric_by_name(name))

    job.__name__ = f"{name}_job"
    job.__doc__ = f"Daily ``{name}`` per (site_id, application_id, traffic_date) over the whole lake."
    return job


session_count_daily_job = _metric_job("session_count")
tab_session_count_daily_job = _metric_job("tab_session_count")
donation_count_daily_job = _metric_job("donation_count")
registration_count_daily_job = _metric_job("registration_count")
confirmed_registration_count_daily_job = _metric_job("confirmed_registration_count")


def daily_traffic_all_days_job(spark: SparkSession, root: str) -> DataFrame:
    """The five daily metrics for every lake day, NULL days included."""
    return daily_traffic(tables.ui_lake(spark, root))


def daily_traffic_recent_job(spark: SparkSession, root: str,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """New report rows for ``as_of`` and the day before, before any upsert."""
    return recent_traffic(tables.ui_lake(spark, root), as_of)


def metric_outer_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-metric daily tables aligned on their keys, keys present in any kept."""
    return aligned_metrics(tables.ui_lake(spark, root))


def dedup_ui_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lake events over the 17 event fields."""
    return dedup_events(tables.ui_lake(spark, root))


def event_type_view_job(spark: SparkSession, root: str,
                        event_type: str = "ValidateClickToGive") -> DataFrame:
    """Lake events of one type with that type's declared columns."""
    return type_view(tables.ui_lake(spark, root), event_type)


def report_key_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Keys already present in the stored report."""
    return report_keys(tables.traffic_report(spark, root))


def upsert_actions_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whether each new two-day row updates a stored key or inserts a new one."""
    new = recent_traffic(tables.ui_lake(spark, root), as_of)
    return upsert_actions(new, tables.traffic_report(spark, root), REPORT_KEYS)


def committed_batch_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed UI rows of committed batches only."""
    return committed_batch_scan(
        tables.ui_landed(spark, root), tables.landing_batches(spark, root), "ui"
    )


DEFAULT_PARTITIONS = (
    ("MainEntry", "2024-03-29"), ("MainEntry", "2024-03-28"),
    ("AdClick", "2023-12-31"), ("Unknown", "2024-03-29"),
)


def tolerant_partition_scan_job(spark: SparkSession, root: str,
                                pairs=DEFAULT_PARTITIONS) -> DataFrame:
    """Rows of the named (event type, day) partitions; missing ones add nothing."""
    return select_partitions(tables.ui_lake(spark, root), pairs)


# --------------------------------------------------------------------------
# Check SQL (DuckDB)
# --------------------------------------------------------------------------

def _metric_sql(event_type: str, alias: str, dedup: bool) -> str:
    src = (
        f"(SELECT DISTINCT {EVENT_COLUMNS_SQL} FROM ui_lake WHERE event = '{event_type}')"
        if dedup else f"(SELECT * FROM ui_lake WHERE event = '{event_type}')"
    )
    return (
        f"SELECT {int_id_sql('site')} AS site_id, {int_id_sql('app')} AS application_id, "
        f"\"timestamp\" AS traffic_date, {weighted_sum_sql(event_type, alias)} "
        f"FROM {src} r GROUP BY 1, 2, 3"
    )


SESSION_COUNT_DAILY_SQL = _metric_sql("MainEntry", "session_count", False)
TAB_SESSION_COUNT_DAILY_SQL = _metric_sql("SiteEntry", "tab_session_count", True)
DONATION_COUNT_DAILY_SQL = _metric_sql("ValidateClickToGive", "donation_count", True)
REGISTRATION_COUNT_DAILY_SQL = _metric_sql("Registration", "registration_count", True)
CONFIRMED_REGISTRATION_COUNT_DAILY_SQL = _metric_sql(
    "RegistrationConfirmed", "confirmed_registration_count", True
)

DAILY_TRAFFIC_ALL_DAYS_SQL = daily_traffic_sql()
DAILY_TRAFFIC_RECENT_SQL = daily_traffic_sql(
    "\"timestamp\" IN (DATE '2024-03-28', DATE '2024-03-29')"
)
METRIC_OUTER_JOIN_SQL = (
    "SELECT site_id, application_id, traffic_date, session_count, tab_session_count, "
    "donation_count, registration_count, confirmed_registration_count "
    f"FROM ({DAILY_TRAFFIC_ALL_DAYS_SQL}) t"
)
DEDUP_UI_EVENTS_SQL = f"SELECT DISTINCT {EVENT_COLUMNS_SQL} FROM ui_lake"
EVENT_TYPE_VIEW_SQL = (
    "SELECT uuid, event, namespace, site, app, code, referer, \"count\", \"timestamp\", source "
    "FROM ui_lake WHERE event = 'ValidateClickToGive'"
)
REPORT_KEY_SCAN_SQL = "SELECT DISTINCT application_id, site_id, traffic_date FROM traffic_report"
UPSERT_ACTIONS_SQL = (
    "SELECT n.application_id, n.site_id, n.traffic_date, "
    "CASE WHEN COALESCE(s.c, 0) > 0 THEN 'update' ELSE 'insert' END AS action, "
    "CAST(COALESCE(s.c, 0) AS BIGINT) AS stored_rows "
    f"FROM ({DAILY_TRAFFIC_RECENT_SQL}) n LEFT JOIN ("
    "SELECT application_id, site_id, traffic_date, COUNT(*) AS c FROM traffic_report GROUP BY 1, 2, 3"
    ") s ON n.application_id IS NOT DISTINCT FROM s.application_id "
    "AND n.site_id IS NOT DISTINCT FROM s.site_id "
    "AND n.traffic_date IS NOT DISTINCT FROM s.traffic_date"
)
COMMITTED_BATCH_SCAN_SQL = (
    "SELECT l.* FROM ui_landed l WHERE l.batch_id IN ("
    "SELECT batch_id FROM landing_batches WHERE stream = 'ui' AND committed)"
)
TOLERANT_PARTITION_SCAN_SQL = (
    "SELECT * FROM ui_lake WHERE (event = 'MainEntry' AND \"timestamp\" = DATE '2024-03-29') "
    "OR (event = 'MainEntry' AND \"timestamp\" = DATE '2024-03-28') "
    "OR (event = 'AdClick' AND \"timestamp\" = DATE '2023-12-31') "
    "OR (event = 'Unknown' AND \"timestamp\" = DATE '2024-03-29')"
)
