"""The daily traffic summary and the jobs that chain it with ingest and organise.

``daily_traffic_summary`` reads only the two day partitions of the five
report event types from the lake (a missing partition reads as empty),
recomputes the two-day report rows and upserts them into the stored report.
Late events for older days still reach the lake, but only the two-day window
reaches the report. A rerun with no new input leaves the report unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators.metrics import TRAFFIC_METRICS, window_days
from sitepulse.plans.traffic import daily_traffic, recent_traffic
from sitepulse.schema import LANDED_SCHEMA, ORDER_SCHEMA
from sitepulse.sinks.lake import (
    _Fs, order_partition_columns, organise, organise_ui_events, read_lake, read_ledger, recover, ui_partition_columns,
)
from sitepulse.sinks.report import upsert_partitioned
from sitepulse.sources.lake import read_partitions, read_table_partitions
from sitepulse.sources.landing import marked_batches, read_batches
from sitepulse.streaming.ingest import run_ingest_to_end

REPORT_TYPES = tuple(m.event_type for m in TRAFFIC_METRICS)


def two_day_rows(spark: SparkSession, lake_root: str, as_of: str | dt.date, lookback_days: int = 1,
                 table: str | None = None) -> DataFrame:
    """New report rows for ``as_of`` and the days before, from the lake partitions alone.

    The partitions are those of the catalog ``table`` if one is named, else the folders of the lake.
    """
    days = window_days(as_of, lookback_days)
    pairs = [(t, d) for t in REPORT_TYPES for d in days]
    events = read_table_partitions(spark, table, pairs) if table else read_partitions(spark, lake_root, pairs)
    return recent_traffic(events, days[-1], lookback_days)


def daily_traffic_summary(spark: SparkSession, lake_root: str, report_path: str,
                          as_of: str | dt.date, lookback_days: int = 1, table: str | None = None) -> None:
    """Recompute ``as_of`` and the day before and upsert them into the report."""
    new = two_day_rows(spark, lake_root, as_of, lookback_days, table)
    upsert_partitioned(spark, new, report_path, touched=window_days(as_of, lookback_days),
                       check_unique=False)


def late_event_refresh(spark: SparkSession, landed: DataFrame, batches: DataFrame, lake_root: str,
                       ledger_root: str, report_path: str, as_of: str | dt.date) -> None:
    """Organise committed landing batches into the lake, then refresh the two-day report."""
    organise_ui_events(spark, landed, batches, lake_root, ledger_root)
    daily_traffic_summary(spark, lake_root, report_path, as_of)


def refresh_touched_days(spark: SparkSession, landed: DataFrame, batches: DataFrame, lake_root: str,
                         ledger_root: str, report_path: str) -> list[dt.date]:
    """Organise new landing batches, then recompute every report day that their events belong to.

    The ledger tells which batches are in the lake; a marker per organising
    run tells which of them have reached the report. A run that stops before
    its markers are written is repeated by the next one. Returns the days.
    """
    organise_ui_events(spark, landed, batches, lake_root, ledger_root)
    fs, done_root = _Fs(spark, ledger_root), f"{ledger_root.rstrip('/')}/refreshed"
    done = {d.split("=", 1)[1] for d in fs.list_dirs(done_root)}
    runs = {d.split("=", 1)[1] for d in fs.list_dirs(f"{ledger_root.rstrip('/')}/committed") if "=" in d} - done
    if not runs:
        return []
    new_batches = read_ledger(spark, ledger_root).where(F.col("run_id").isin(*runs)).select("batch_id")
    events = landed.where(F.col("event").isin(*REPORT_TYPES) & F.col("timestamp").isNotNull())
    days = sorted(r[0] for r in events.join(new_batches, "batch_id", "left_semi").select("timestamp").distinct().collect())
    if days:
        rows = read_partitions(spark, lake_root, [(t, d) for t in REPORT_TYPES for d in days])
        upsert_partitioned(spark, daily_traffic(rows), report_path, touched=days, check_unique=False)
    for run in runs:
        fs.fs.mkdirs(fs.path(f"{done_root}/run={run}"))
    return days


def _progress_day(spark: SparkSession, progress_root: str) -> dt.date | None:
    """Last finished day: the greatest ``as_of=<day>`` marker folder."""
    days = [d.split("=", 1)[1] for d in _Fs(spark, progress_root).list_dirs(progress_root)
            if d.startswith("as_of=")]
    return max((dt.date.fromisoformat(d) for d in days), default=None)


def _mark_done(spark: SparkSession, progress_root: str, as_of: dt.date) -> None:
    fs = _Fs(spark, progress_root)
    fs.fs.mkdirs(fs.path(f"{progress_root.rstrip('/')}/as_of={as_of.isoformat()}"))


def backfill(spark: SparkSession, lake_root: str, report_path: str, progress_root: str) -> list[dt.date]:
    """Run the two-day summary for every day from the first to the last lake day, in order.

    Each finished day leaves a marker folder under ``progress_root`` once its
    upsert has replaced the report partitions; a rerun resumes after the last
    marked day. Days whose window holds no lake data produce
    no rows and are skipped without changing the result. Returns the days run.
    """
    lake = read_lake(spark, lake_root)
    days = sorted(r[0] for r in lake.select("eventDate").where(F.col("eventDate").isNotNull())
                  .distinct().collect())
    if not days:
        return []
    first, last = days[0], days[-1]
    candidates = sorted({d for day in days for d in (day, day + dt.timedelta(days=1)) if first <= d <= last})
    done = _progress_day(spark, progress_root)
    ran = []
    for as_of in candidates:
        if done is not None and as_of <= done:
            continue
        daily_traffic_summary(spark, lake_root, report_path, as_of)
        _mark_done(spark, progress_root, as_of)
        ran.append(as_of)
    return ran


def organise_stream_landing(spark: SparkSession, landing_root: str, lake_root: str, ledger_root: str,
                            stream: str = "ui", table: str | None = None) -> list[str]:
    """Move marked landing folders (``batch_id=<id>``) of the 'ui' or 'orders' stream into its lake.

    Folder names are matched against the ledger first, so a run reads only
    the batches it has not loaded yet, however long the landing history is.
    """
    schema, partitions = {"ui": (LANDED_SCHEMA, ui_partition_columns()),
                          "orders": (ORDER_SCHEMA, order_partition_columns())}[stream]
    by_id = marked_batches(spark, landing_root)
    if not by_id:
        return []
    listed = spark.createDataFrame([(i,) for i in by_id], "batch_id long")
    new_ids = sorted(r.batch_id for r in listed.join(read_ledger(spark, ledger_root), "batch_id", "left_anti").collect())
    if not new_ids:
        return recover(spark, lake_root, ledger_root, table)
    rows = read_batches(spark, landing_root, [by_id[i] for i in new_ids], schema)
    ready = spark.createDataFrame([(i,) for i in new_ids], "batch_id long")
    return organise(spark, rows, ready, lake_root, ledger_root, partitions, table)


def end_to_end(spark: SparkSession, messages: DataFrame, landed: DataFrame, batches: DataFrame,
               work: dict[str, str], as_of: str | dt.date, state_partitions: int | None = None) -> None:
    """Ingest stream records, organise every committed batch, then refresh the report.

    ``work`` names the folders: ``landing``, ``quarantine``, ``checkpoint``,
    ``lake``, ``ledger`` (landing registry batches), ``stream_ledger`` (stream
    batches) and ``report``. Every stage is replay-safe, so rerunning the whole
    chain with no new input leaves the lake and the report unchanged.
    """
    run_ingest_to_end(spark, messages, work["landing"], work["quarantine"], work["checkpoint"],
                      state_partitions=state_partitions)
    organise_ui_events(spark, landed, batches, work["lake"], work["ledger"])
    organise_stream_landing(spark, work["landing"], work["lake"], work["stream_ledger"])
    daily_traffic_summary(spark, work["lake"], work["report"], as_of)
