"""Audits of the lake, the landing area and the stored report.

These jobs help operators check completeness, skew and data quality: how the
lake is laid out, how late events arrive, which ids are malformed, which
events were resent or conflict, and how the stored report compares with a
recomputation.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.dates import utc_date
from sitepulse.functions.ids import parse_int_id
from sitepulse.plans.sql import EVENT_COLUMNS_SQL, daily_traffic_sql, int_id_sql
from sitepulse.plans.traffic import daily_traffic
from sitepulse.schema import EVENT_FIELDS, REPORT_KEYS, REPORT_METRICS
from sitepulse.sources import tables


def event_type_mix(events: DataFrame) -> DataFrame:
    """Rows, weight and distinct uuids per event day and raw event name."""
    return events.groupBy(F.col("timestamp").alias("event_date"), "event").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("count").cast("long").alias("weight"),
        F.count_distinct("uuid").alias("distinct_uuids"),
    )


def lake_partition_inventory(events: DataFrame) -> DataFrame:
    """Rows and source batches per (event type, day) partition."""
    return events.groupBy(F.col("event").alias("event_type"), F.col("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )


def duplicate_events(events: DataFrame) -> DataFrame:
    """Uuids on more than one row: exact re-sends versus conflicting rows.

    Exact copies are first collapsed per distinct row (with map-side partial
    aggregation), so a uuid re-sent many times costs one row per task in the
    shuffle; the per-uuid step then sees distinct rows only.
    """
    per_row = (
        events.where(F.col("uuid").isNotNull())
        .groupBy(*EVENT_FIELDS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_uuid = per_row.groupBy("uuid").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("event").alias("event_types"),
    )
    return per_uuid.where(F.col("rows") > 1).select(
        "uuid", "rows", "distinct_rows", "event_types",
        (F.col("distinct_rows") == 1).alias("exact_copies"),
    )


def invalid_keys(events: DataFrame) -> DataFrame:
    """Raw site and app values that do not read as integer ids, with row counts."""
    pairs = events.select(
        F.explode(
            F.array(
                F.struct(F.lit("site").alias("field"), F.col("site").alias("raw_value")),
                F.struct(F.lit("app").alias("field"), F.col("app").alias("raw_value")),
            )
        ).alias("p")
    ).select("p.field", "p.raw_value")
    return (
        pairs.where(parse_int_id("raw_value").isNull())
        .groupBy("field", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def site_key_variants(events: DataFrame) -> DataFrame:
    """Per integer site id, the distinct raw spellings that read as it.

    Spellings are counted first, so the list built per site holds distinct
    spellings only, never one entry per row.
    """
    spellings = (
        events.select(parse_int_id("site").alias("site_id"), "site")
        .where(F.col("site_id").isNotNull())
        .groupBy("site_id", "site")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return spellings.groupBy("site_id").agg(
        F.array_sort(F.collect_list("site")).alias("variants"),
        F.sum("n").cast("long").alias("rows"),
    )


def batch_commit_audit(batches: DataFrame, ui_landed: DataFrame, order_landed: DataFrame) -> DataFrame:
    """Per registered batch: stream, commit state and landed rows (0 if none)."""
    counts = ui_landed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "stream", F.lit("ui")
    ).unionByName(
        order_landed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).withColumn(
            "stream", F.lit("orders")
        )
    )
    joined = batches.join(counts, ["batch_id", "stream"], "left")
    return joined.select(
        "batch_id", "stream", "written_at", "committed",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def late_arrivals(ui_landed: DataFrame, batches: DataFrame) -> DataFrame:
    """Committed landed rows by batch day and lateness in days.

    Rows are first reduced to (batch, event day) counts, so the join with the
    batch registry sees one row per batch and day rather than one per event.
    """
    per_batch = ui_landed.groupBy("batch_id", "timestamp").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("count").alias("weight")
    )
    ready = batches.where((F.col("stream") == "ui") & F.col("committed")).select(
        "batch_id", utc_date("written_at").alias("batch_day")
    )
    joined = per_batch.join(ready, "batch_id")
    return joined.groupBy(
        "batch_day", F.datediff("batch_day", "timestamp").cast("int").alias("lateness_days")
    ).agg(F.sum("rows").cast("long").alias("rows"), F.sum("weight").cast("long").alias("weight"))


def report_duplicates(report: DataFrame) -> DataFrame:
    """Report keys stored more than once, with their number of distinct versions."""
    version = F.struct("record_type_id", *REPORT_METRICS)
    return (
        report.groupBy(*REPORT_KEYS)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(version).alias("distinct_versions"))
        .where(F.col("rows") > 1)
    )


def reconcile_report(report: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Classify each key as 'match', 'mismatch', 'missing' (not stored) or 'extra' (not recomputed).

    Planned as groupings, not a full outer join. Stored rows first collapse to
    (key, version) counts with map-side partial aggregation, and recomputed
    rows (one per key) are stacked beside them; one grouping per key then
    compares versions. NULL key parts group as values, and a key stored many
    times or a hot NULL key never gathers its raw rows in one task.
    """
    version = F.struct(*REPORT_METRICS)
    stored = report.groupBy(*REPORT_KEYS, version.alias("v")).agg(F.count(F.lit(1)).alias("n")).select(
        *REPORT_KEYS, "v", "n", F.lit(False).alias("is_new"))
    fresh = recomputed.select(*REPORT_KEYS, version.alias("v"), F.lit(0).cast("long").alias("n"),
                              F.lit(True).alias("is_new"))
    g = stored.unionByName(fresh).groupBy(*REPORT_KEYS).agg(
        F.sum("n").cast("long").alias("stored_rows"),
        F.max(F.col("is_new").cast("int")).alias("_has_new"),
        F.count(F.when(~F.col("is_new"), F.lit(1))).alias("_versions"),
        F.max(F.when(~F.col("is_new"), F.col("v"))).alias("_stored_v"),
        F.max(F.when(F.col("is_new"), F.col("v"))).alias("_new_v"),
    )
    status = (
        F.when(F.col("stored_rows") == 0, F.lit("missing"))
        .when(F.col("_has_new") == 0, F.lit("extra"))
        .when((F.col("_versions") == 1) & F.col("_stored_v").eqNullSafe(F.col("_new_v")), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return g.select(*REPORT_KEYS, "stored_rows", status.alias("status"))


def event_type_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Traffic composition per event type and day."""
    return event_type_mix(tables.ui_lake(spark, root))


def lake_partition_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows and batches per lake partition."""
    return lake_partition_inventory(tables.ui_lake(spark, root))


def duplicate_event_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Event ids seen on more than one lake row."""
    return duplicate_events(tables.ui_lake(spark, root))


def invalid_key_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Malformed raw site and app ids with their row counts."""
    return invalid_keys(tables.ui_lake(spark, root))


def site_key_variants_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw spellings per integer site id."""
    return site_key_variants(tables.ui_lake(spark, root))


def batch_commit_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows per registered landing batch."""
    return batch_commit_audit(
        tables.landing_batches(spark, root), tables.ui_landed(spark, root), tables.order_landed(spark, root)
    )


def late_arrival_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Lateness of landed events relative to their batch day."""
    return late_arrivals(tables.ui_landed(spark, root), tables.landing_batches(spark, root))


def report_duplicate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Keys repeated in the stored report."""
    return report_duplicates(tables.traffic_report(spark, root))


def report_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored report against a recomputation from the whole lake."""
    return reconcile_report(tables.traffic_report(spark, root), daily_traffic(tables.ui_lake(spark, root)))


EVENT_TYPE_MIX_SQL = (
    "SELECT \"timestamp\" AS event_date, event, COUNT(*) AS rows, "
    "CAST(SUM(\"count\") AS BIGINT) AS weight, COUNT(DISTINCT uuid) AS distinct_uuids "
    "FROM ui_lake GROUP BY 1, 2"
)
LAKE_PARTITION_INVENTORY_SQL = (
    "SELECT event AS event_type, \"timestamp\" AS event_date, COUNT(*) AS rows, "
    "COUNT(DISTINCT batch_id) AS batches, MIN(batch_id) AS first_batch_id, "
    "MAX(batch_id) AS last_batch_id FROM ui_lake GROUP BY 1, 2"
)
DUPLICATE_EVENT_AUDIT_SQL = (
    "SELECT uuid, rows, distinct_rows, event_types, distinct_rows = 1 AS exact_copies FROM ("
    "SELECT uuid, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, "
    "COUNT(DISTINCT event) AS event_types FROM ("
    f"SELECT {EVENT_COLUMNS_SQL}, COUNT(*) AS n FROM ui_lake WHERE uuid IS NOT NULL "
    f"GROUP BY {EVENT_COLUMNS_SQL}) d GROUP BY uuid) u WHERE rows > 1"
)
INVALID_KEY_AUDIT_SQL = (
    f"SELECT 'site' AS field, site AS raw_value, COUNT(*) AS rows FROM ui_lake "
    f"WHERE {int_id_sql('site')} IS NULL GROUP BY 2 "
    f"UNION ALL SELECT 'app' AS field, app AS raw_value, COUNT(*) AS rows FROM ui_lake "
    f"WHERE {int_id_sql('app')} IS NULL GROUP BY 2"
)
SITE_KEY_VARIANTS_SQL = (
    f"SELECT site_id, list_sort(list(DISTINCT site)) AS variants, COUNT(*) AS rows FROM ("
    f"SELECT {int_id_sql('site')} AS site_id, site FROM ui_lake) s "
    "WHERE site_id IS NOT NULL GROUP BY 1"
)
BATCH_COMMIT_AUDIT_SQL = (
    "SELECT b.batch_id, b.stream, timezone('UTC', b.written_at) AS written_at, b.committed, "
    "CAST(COALESCE(CASE WHEN b.stream = 'ui' THEN u.n WHEN b.stream = 'orders' THEN o.n END, 0) "
    "AS BIGINT) AS rows FROM landing_batches b "
    "LEFT JOIN (SELECT batch_id, COUNT(*) AS n FROM ui_landed GROUP BY 1) u ON u.batch_id = b.batch_id "
    "LEFT JOIN (SELECT batch_id, COUNT(*) AS n FROM order_landed GROUP BY 1) o ON o.batch_id = b.batch_id"
)
LATE_ARRIVAL_PROFILE_SQL = (
    "SELECT batch_day, CAST(batch_day - l.\"timestamp\" AS INTEGER) AS lateness_days, "
    "COUNT(*) AS rows, CAST(SUM(l.\"count\") AS BIGINT) AS weight FROM ui_landed l "
    "JOIN (SELECT batch_id, CAST(timezone('UTC', written_at) AS DATE) AS batch_day "
    "FROM landing_batches WHERE stream = 'ui' AND committed) b ON l.batch_id = b.batch_id "
    "GROUP BY 1, 2"
)
REPORT_DUPLICATE_KEYS_SQL = (
    "SELECT application_id, site_id, traffic_date, COUNT(*) AS rows, "
    "COUNT(DISTINCT (record_type_id, session_count, tab_session_count, donation_count, "
    "registration_count, confirmed_registration_count)) AS distinct_versions "
    "FROM traffic_report GROUP BY 1, 2, 3 HAVING COUNT(*) > 1"
)
_NS = " AND ".join(f"s.{k} IS NOT DISTINCT FROM r.{k}" for k in REPORT_KEYS)
_SAME = " AND ".join(f"s.{m} IS NOT DISTINCT FROM r.{m}" for m in REPORT_METRICS)
REPORT_RECONCILIATION_SQL = (
    "SELECT application_id, site_id, traffic_date, stored_rows, CASE "
    "WHEN stored_rows = 0 THEN 'missing' WHEN NOT has_r THEN 'extra' "
    "WHEN all_same THEN 'match' ELSE 'mismatch' END AS status FROM ("
    "SELECT COALESCE(k.application_id) AS application_id, k.site_id, k.traffic_date, "
    "CAST((SELECT COUNT(*) FROM traffic_report s WHERE "
    + " AND ".join(f"s.{c} IS NOT DISTINCT FROM k.{c}" for c in REPORT_KEYS)
    + ") AS BIGINT) AS stored_rows, "
    "EXISTS (SELECT 1 FROM recomputed r WHERE "
    + " AND ".join(f"r.{c} IS NOT DISTINCT FROM k.{c}" for c in REPORT_KEYS)
    + ") AS has_r, "
    f"COALESCE((SELECT BOOL_AND({_SAME}) FROM traffic_report s JOIN recomputed r ON {_NS} WHERE "
    + " AND ".join(f"s.{c} IS NOT DISTINCT FROM k.{c}" for c in REPORT_KEYS)
    + "), FALSE) AS all_same FROM ("
    "SELECT application_id, site_id, traffic_date FROM traffic_report UNION "
    "SELECT application_id, site_id, traffic_date FROM recomputed) k) t"
)
REPORT_RECONCILIATION_SQL = (
    f"WITH recomputed AS ({daily_traffic_sql()}) " + REPORT_RECONCILIATION_SQL
)
