"""Schemas of the UI event, landing, lake, order and report tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields of a UI event, in wire and storage order.
EVENT_FIELDS: tuple[str, ...] = (
    "event", "namespace", "host", "path", "method", "site", "app", "code",
    "referer", "origin", "page", "adId", "placementId", "count", "timestamp",
    "source", "uuid",
)

# Event fields that hold 32-bit integers; every other field but timestamp is text.
EVENT_INT_FIELDS: tuple[str, ...] = ("page", "adId", "placementId", "count")
EVENT_STRING_FIELDS: tuple[str, ...] = tuple(
    f for f in EVENT_FIELDS if f not in EVENT_INT_FIELDS and f != "timestamp"
)


def _event_field_type(name: str) -> T.DataType:
    if name in EVENT_INT_FIELDS:
        return T.IntegerType()
    if name == "timestamp":
        return T.DateType()
    return T.StringType()


UI_EVENT_SCHEMA = T.StructType(
    [T.StructField(f, _event_field_type(f), True) for f in EVENT_FIELDS]
)

# Landed and lake rows carry the id of the landing batch they came from.
LANDED_SCHEMA = T.StructType(
    UI_EVENT_SCHEMA.fields + [T.StructField("batch_id", T.LongType(), True)]
)

# The organised lake adds its two partition columns.
LAKE_PARTITION_COLUMNS: tuple[str, ...] = ("eventType", "eventDate")
LAKE_SCHEMA = T.StructType(
    LANDED_SCHEMA.fields
    + [
        T.StructField("eventType", T.StringType(), True),
        T.StructField("eventDate", T.DateType(), True),
    ]
)

# Position of a stream record: one position always holds the same record.
POSITION_COLUMNS: tuple[str, ...] = ("topic", "kafka_partition", "kafka_offset")

# Stream records as the Kafka source delivers them, after renaming.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("kafka_key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

DEFAULT_TOPICS: tuple[str, ...] = ("ui-events", "ui-events-mobile")

BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("stream", T.StringType(), True),
        T.StructField("written_at", T.TimestampType(), True),
        T.StructField("committed", T.BooleanType(), True),
    ]
)

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("site", T.StringType(), True),
        T.StructField("app", T.StringType(), True),
        T.StructField("uuid", T.StringType(), True),
        T.StructField("amount", T.DecimalType(12, 2), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("createdAt", T.TimestampType(), True),
        T.StructField("note", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)

# Key and metric columns of the daily traffic report.
REPORT_KEYS: tuple[str, ...] = ("application_id", "site_id", "traffic_date")
REPORT_METRICS: tuple[str, ...] = (
    "session_count", "tab_session_count", "donation_count",
    "registration_count", "confirmed_registration_count",
)
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("application_id", T.IntegerType(), True),
        T.StructField("site_id", T.IntegerType(), True),
        T.StructField("record_type_id", T.IntegerType(), True),
        T.StructField("traffic_date", T.DateType(), True),
    ]
    + [T.StructField(m, T.LongType(), True) for m in REPORT_METRICS]
)
REPORT_COLUMNS: tuple[str, ...] = tuple(f.name for f in REPORT_SCHEMA.fields)

# Columns each event type declares, in order. Reports narrow to these only after
# whole-row deduplication, which compares all 17 fields.
_BASE_TYPE_COLUMNS = ("uuid", "event", "namespace", "site", "app", "code", "count", "timestamp")
TYPE_COLUMNS: dict[str, tuple[str, ...]] = {
    "MainEntry": _BASE_TYPE_COLUMNS,
    "ValidateClickToGive": (
        "uuid", "event", "namespace", "site", "app", "code", "referer", "count",
        "timestamp", "source",
    ),
    "SiteEntry": _BASE_TYPE_COLUMNS + ("source",),
    "Registration": _BASE_TYPE_COLUMNS + ("source",),
    "RegistrationConfirmed": _BASE_TYPE_COLUMNS + ("source",),
    "AdImpression": (
        "uuid", "event", "namespace", "site", "app", "adId", "placementId", "count",
        "timestamp", "source",
    ),
    "LinkFollowed": _BASE_TYPE_COLUMNS + ("source",),
    "ThirdPartyClick": _BASE_TYPE_COLUMNS + ("source",),
}
