"""Live views over the record stream, kept current in keyed tables.

Each micro-batch is reduced to a small table of changes that merges with the
changes of all others in any order (:mod:`sitepulse.sinks.keyed`). So a view
holds the same rows as a batch job over the same records, whatever the
micro-batch boundaries, restarts or order of arrival: a topic partition that
resumes after days of standstill is counted in full. No watermark is needed and
no operator state builds up in the checkpoint; what earlier micro-batches have
counted is looked up in files, of which only the offsets or event days of the
current micro-batch are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sitepulse.functions.dates import utc_date
from sitepulse.functions.decode import explode_events, with_decoded
from sitepulse.functions.ids import parse_int_id
from sitepulse.operators.metrics import DAILY_TRAFFIC, ReportSpec, ad_traffic_spec, as_report_rows, metric_sums
from sitepulse.schema import DEFAULT_TOPICS, EVENT_FIELDS, POSITION_COLUMNS, REPORT_SCHEMA
from sitepulse.sinks.keyed import read_current, write_changes
from sitepulse.streaming.ingest import (
    landing_batch_id, new_positions, start_with_state_partitions, topic_records, unseen_rows,
)

POSITION = list(POSITION_COLUMNS)


@dataclass(frozen=True)
class LiveView:
    """A view's columns, the changes one micro-batch makes, and how changes merge.

    ``changes`` takes the micro-batch's decoded new records, its id and the
    view's folder. ``merge`` takes and returns rows of ``schema``.
    """

    schema: T.StructType
    changes: Callable[[DataFrame, int, str], DataFrame]
    merge: Callable[[DataFrame], DataFrame]


# --------------------------------------------------------------------------
# Daily reports
# --------------------------------------------------------------------------

def live_report(spec: ReportSpec, schema: T.StructType, lateness_days: int = 2) -> LiveView:
    """A daily metric report kept current from the record stream.

    ``spec`` is any report of :mod:`sitepulse.operators.metrics` keyed by
    ``traffic_date``. An event counts when its day is at most ``lateness_days``
    before the UTC day of its arrival. Of equal events of a deduplicated type
    only the first counts: the fingerprints of counted events are kept by
    micro-batch, and a micro-batch reads those of its own event days only.
    Events counted raw leave no trace but their sums.
    """
    types = [m.event_type for m in spec.metrics]
    deduped = [m.event_type for m in spec.metrics if m.dedup]
    keys = [build().alias(name) for name, build in spec.keys]

    def totals(rows: DataFrame, sums) -> DataFrame:
        return as_report_rows(rows.groupBy(*spec.key_names).agg(*sums), schema.fieldNames())

    def changes(decoded: DataFrame, batch_id: int, root: str) -> DataFrame:
        events = explode_events(decoded, keep=["received_at"]).where(
            F.col("event").isin(*types) & (F.col("timestamp") >= F.date_sub(utc_date("received_at"), lateness_days)))
        once = F.col("event").isin(*deduped)
        fingerprint = F.unhex(F.md5(F.to_json(F.struct(*EVENT_FIELDS))))
        fresh = unseen_rows(events.where(once).select(*keys, "event", "count", fingerprint.alias("fingerprint")),
                            batch_id, [f"{root}/events"], ["traffic_date", "fingerprint"], "traffic_date")
        path = f"{root}/events/batch_id={batch_id}"
        fresh.write.mode("overwrite").parquet(path)
        counted = events.sparkSession.read.schema(fresh.schema).parquet(path).drop("fingerprint")
        raw = events.where(~once).select(*keys, "event", "count")
        return totals(counted.unionByName(raw), metric_sums(spec))

    def merge(rows: DataFrame) -> DataFrame:
        return totals(rows, [F.sum(m.name).alias(m.name) for m in spec.metrics])

    return LiveView(schema, changes, merge)


AD_TRAFFIC_SCHEMA = T.StructType([
    T.StructField("application_id", T.IntegerType()), T.StructField("site_id", T.IntegerType()),
    T.StructField("content_ad_placement_id", T.IntegerType()), T.StructField("impression_count", T.LongType()),
    T.StructField("click_count", T.LongType()), T.StructField("record_type_id", T.IntegerType()),
    T.StructField("traffic_date", T.DateType()),
])


def live_traffic(lateness_days: int = 2) -> LiveView:
    """The five daily traffic metrics per site, application and day."""
    return live_report(DAILY_TRAFFIC, REPORT_SCHEMA, lateness_days)


def live_ad_traffic(click_type: str = "AdClick", lateness_days: int = 2) -> LiveView:
    """Daily ad impressions and clicks per placement."""
    return live_report(ad_traffic_spec(click_type), AD_TRAFFIC_SCHEMA, lateness_days)


# --------------------------------------------------------------------------
# Ingest health per five minutes
# --------------------------------------------------------------------------

MESSAGE_RATE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("messages", T.LongType()), T.StructField("bad", T.LongType()),
    T.StructField("events", T.LongType()),
])


def message_rate() -> LiveView:
    """Records, bad records and decoded events per topic and five-minute arrival window."""
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("topic", "window_start").agg(*[F.sum(c).alias(c) for c in ("messages", "bad", "events")])

    def changes(decoded: DataFrame, batch_id: int, root: str) -> DataFrame:
        bad = F.col("_decoded.reason").isNotNull()
        return merge(decoded.select(
            "topic", F.window("received_at", "5 minutes")["start"].alias("window_start"),
            F.lit(1).cast("long").alias("messages"), bad.cast("long").alias("bad"),
            F.when(bad, F.lit(0)).otherwise(F.size("_decoded.events")).cast("long").alias("events")))

    return LiveView(MESSAGE_RATE_SCHEMA, changes, merge)


QUARANTINE_RATE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("hour", T.TimestampType()),
    T.StructField("messages", T.LongType()), T.StructField("quarantined", T.LongType()),
    T.StructField("quarantine_rate", T.DoubleType()),
])


def quarantine_rate() -> LiveView:
    """Records and the share of them that cannot be decoded, per topic and UTC hour of arrival."""
    def merge(rows: DataFrame) -> DataFrame:
        sums = rows.groupBy("topic", "hour").agg(*[F.sum(c).alias(c) for c in ("messages", "quarantined")])
        return sums.withColumn("quarantine_rate", F.col("quarantined") / F.col("messages"))

    def changes(decoded: DataFrame, batch_id: int, root: str) -> DataFrame:
        return merge(decoded.select(
            "topic", F.window("received_at", "1 hour")["start"].alias("hour"),
            F.lit(1).cast("long").alias("messages"),
            F.col("_decoded.reason").isNotNull().cast("long").alias("quarantined")))

    return LiveView(QUARANTINE_RATE_SCHEMA, changes, merge)


# --------------------------------------------------------------------------
# First arrival per event id
# --------------------------------------------------------------------------

FIRST_SEEN_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()), T.StructField("element_index", T.IntegerType()),
    T.StructField("event", T.StringType()), T.StructField("occurrences", T.LongType()),
])


def first_seen() -> LiveView:
    """Per uuid: its earliest arrival (time, then position) and how many events carried it."""
    def merge(rows: DataFrame) -> DataFrame:
        arrival = F.struct("received_at", *POSITION, "element_index", "event")
        first = rows.groupBy("uuid").agg(F.min(arrival).alias("first"), F.sum("occurrences").alias("occurrences"))
        return first.select("uuid", "first.*", "occurrences")

    def changes(decoded: DataFrame, batch_id: int, root: str) -> DataFrame:
        events = explode_events(decoded, keep=[*POSITION, "received_at"]).where(F.col("uuid").isNotNull())
        return merge(events.withColumn("occurrences", F.lit(1).cast("long")))

    return LiveView(FIRST_SEEN_SCHEMA, changes, merge)


# --------------------------------------------------------------------------
# Activity sessions per site
# --------------------------------------------------------------------------

SESSION_SCHEMA = T.StructType([
    T.StructField("site_id", T.IntegerType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("events", T.LongType()),
])


def activity_sessions(gap_minutes: int = 30) -> LiveView:
    """Per site, the longest runs of arrivals at most ``gap_minutes`` apart.

    Arrivals within one clock interval of that length always share a run, so
    they are first counted per interval. Only those few rows of a site meet in
    one task, however busy the site is.
    """
    gap = gap_minutes * 60_000_000

    def merge(rows: DataFrame) -> DataFrame:
        by_start = Window.partitionBy("site_id").orderBy("session_start", "session_end")
        before = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
        opens = F.unix_micros("session_start") - F.unix_micros(before) > gap
        runs = rows.withColumn("_opens", F.coalesce(opens, F.lit(True)).cast("int")).withColumn(
            "_run", F.sum("_opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        return runs.groupBy("site_id", "_run").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            F.sum("events").alias("events")).drop("_run")

    def changes(decoded: DataFrame, batch_id: int, root: str) -> DataFrame:
        arrivals = explode_events(decoded, keep=["received_at"]).select(
            parse_int_id("site").alias("site_id"), "received_at").where(F.col("site_id").isNotNull())
        return merge(arrivals.groupBy("site_id", F.floor(F.unix_micros("received_at") / gap).alias("_interval")).agg(
            F.min("received_at").alias("session_start"), F.max("received_at").alias("session_end"),
            F.count(F.lit(1)).alias("events")).drop("_interval"))

    return LiveView(SESSION_SCHEMA, changes, merge)


# --------------------------------------------------------------------------
# Running and reading views
# --------------------------------------------------------------------------

def start_view(messages: DataFrame, view: LiveView, table_root: str, checkpoint: str,
               topics: str | Iterable[str] = DEFAULT_TOPICS, available_now: bool = False,
               processing_time: str = "1 minute", shuffle_partitions: int | None = None,
               fold_every: int = 100) -> StreamingQuery:
    """Keep a view under ``table_root`` current from a stream of records.

    A position read again, also through another checkpoint, counts once.
    """
    root = table_root.rstrip("/")

    def update(batch: DataFrame, micro_batch: int) -> None:
        batch_id = landing_batch_id(batch.sparkSession, checkpoint, micro_batch)
        # Kept decoded: a view may pass over its records several times, and decoding is the larger part of the work.
        decoded = with_decoded(new_positions(batch, batch_id, [f"{root}/positions"])).drop("value").persist()
        try:
            decoded.select(POSITION).write.mode("overwrite").parquet(f"{root}/positions/batch_id={batch_id}")
            write_changes(view.changes(decoded, batch_id, root), batch_id, root, view.merge, fold_every)
        finally:
            decoded.unpersist()

    stream = topic_records(messages, topics).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime=processing_time)
    return start_with_state_partitions(stream, shuffle_partitions)


def run_view_to_end(messages: DataFrame, view: LiveView, table_root: str, checkpoint: str, **options) -> None:
    """Process every available record into the view's table, then stop."""
    start_view(messages, view, table_root, checkpoint, available_now=True, **options).awaitTermination()


def read_view(spark: SparkSession, view: LiveView, table_root: str) -> DataFrame:
    """The view's current rows."""
    return read_current(spark, table_root, view.merge, view.schema)
