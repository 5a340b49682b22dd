"""Decoding stream records: events, quarantined records and event times.

Records are deduplicated by position (topic, partition, offset) first, since a
position always holds the same record and may be read more than once. Each
record is parsed once; good records explode into one row per event and bad
ones carry the reason of the first failed check.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.dates import floor_instant, iso_instant, iso_text_to_utc_date
from sitepulse.functions.decode import bad_records, explode_events, timestamp_texts, with_decoded
from sitepulse.functions.ids import strip_space
from sitepulse.schema import DEFAULT_TOPICS, EVENT_FIELDS, POSITION_COLUMNS
from sitepulse.sources import tables
from sitepulse.sources.kafka import record_values

POSITION = list(POSITION_COLUMNS)


def decode_messages(records: DataFrame) -> DataFrame:
    """Events of good records with their position and ``element_index``."""
    return explode_events(with_decoded(records), keep=POSITION)


def quarantine(records: DataFrame) -> DataFrame:
    """Bad records with position, arrival time, raw value and reason."""
    return bad_records(with_decoded(records), keep=POSITION + ["received_at", "value"])


def decode_lines(lines: DataFrame, value_col: str = "value", keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Decode a batch or stream of text lines: (events, bad lines), both with the columns to ``keep``.

    Lines are trimmed; empty lines are skipped and are not bad. Each line is
    decoded like a stream record.
    """
    trimmed = lines.select(*keep, strip_space(value_col).alias("value")).where(
        F.col("value").isNotNull() & (F.col("value") != F.lit(""))
    )
    decoded = with_decoded(trimmed)
    return explode_events(decoded, keep).select(*EVENT_FIELDS, *keep), bad_records(decoded, keep=["value", *keep])


def event_dates(records: DataFrame) -> DataFrame:
    """Per element of object-shaped records: its timestamp text and UTC event day."""
    texts = timestamp_texts(records, "value", keep=POSITION)
    return texts.withColumn("event_date", iso_text_to_utc_date("timestamp_text"))


def ingest_lag_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of arrival delay per topic and hour.

    Only events whose time is a full date-time with offset count. The delay is
    arrival minus event instant in seconds (negative when the event claims a
    later time).
    """
    events = explode_events(with_decoded(records), keep=POSITION + ["received_at"], with_timestamp_text=True)
    instant = iso_instant("timestamp_text")
    lags = events.where(instant.isNotNull()).select(
        "topic",
        floor_instant("received_at", 3600).alias("hour"),
        ((F.unix_micros("received_at") - F.unix_micros(instant)) / F.lit(1_000_000.0)).alias("lag_seconds"),
    )
    q = F.percentile_approx("lag_seconds", [0.5, 0.95], accuracy)
    return lags.groupBy("topic", "hour").agg(F.count(F.lit(1)).alias("events"), q.alias("q")).select(
        "topic", "hour", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """Bad records per topic, UTC arrival day and reason, to watch producer breakage."""
    bad = quarantine(records)
    from sitepulse.functions.dates import utc_date

    return bad.groupBy("topic", utc_date("received_at").alias("received_day"), "reason").agg(
        F.count(F.lit(1)).alias("records")
    )


def _records(spark: SparkSession, root: str, topics: str | Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    return record_values(tables.ui_messages(spark, root), topics)


def decode_ui_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Decoded events of the stored stream records."""
    return decode_messages(_records(spark, root))


def quarantine_bad_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored stream records that cannot be decoded."""
    return quarantine(_records(spark, root))


def kafka_value_decode_job(spark: SparkSession, root: str,
                           topics: str = "ui-events,ui-events-mobile") -> DataFrame:
    """Record values of the listed topics as text, one per position, key dropped."""
    return _records(spark, root, topics)


def event_date_utc_job(spark: SparkSession, root: str) -> DataFrame:
    """UTC event day of each element's timestamp text."""
    return event_dates(_records(spark, root))


def quarantine_reason_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined records per topic, day and reason."""
    return quarantine_reasons(_records(spark, root))


def approx_ingest_lag_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delay quantiles per topic and hour."""
    return ingest_lag_quantiles(_records(spark, root))


KAFKA_VALUE_DECODE_SQL = (
    "SELECT DISTINCT topic, kafka_partition, kafka_offset, timezone('UTC', received_at) AS received_at, "
    "value FROM ui_messages "
    "WHERE topic IN ('ui-events', 'ui-events-mobile')"
)
