"""Taking faulty landing batches out of the event lake again, and out of the report.

A rollback first notes which report keys the batches' events had counted for,
then removes their rows from the lake, and then computes those keys anew from
what remains. A rerun after a stop finds the noted keys and completes what is
left; one after a finished rollback changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.ids import parse_int_id
from sitepulse.operators.merge import _null_safe, _renamed_keys
from sitepulse.plans.sql import REPORT_COLUMNS_SQL, daily_traffic_sql, int_id_sql
from sitepulse.plans.summary import REPORT_TYPES
from sitepulse.plans.traffic import daily_traffic
from sitepulse.schema import LAKE_PARTITION_COLUMNS, LAKE_SCHEMA, REPORT_KEYS, REPORT_SCHEMA
from sitepulse.sinks.lake import read_lake
from sitepulse.sinks.partitions import finish_interrupted, keep_only, partition_path
from sitepulse.sinks.report import read_partitioned
from sitepulse.sources.lake import read_partitions
from sitepulse.sources.landing import read_committed_dirs


def _note_keys(faulty: DataFrame, log_root: str) -> DataFrame:
    """Add the report keys of faulty rows to the log; returns all keys that it holds."""
    keys = faulty.where(F.col("event").isin(*REPORT_TYPES) & F.col("timestamp").isNotNull()).select(
        parse_int_id("app").alias("application_id"), parse_int_id("site").alias("site_id"),
        F.col("timestamp").alias("traffic_date")).distinct()
    keys.write.parquet(f"{log_root}/{uuid.uuid4().hex[:16]}")
    return read_committed_dirs(faulty.sparkSession, log_root, keys.schema).distinct()


def remove_batches(spark: SparkSession, lake_root: str, first_batch: int, last_batch: int) -> None:
    """Rewrite the lake partitions that hold rows of the batches without those rows."""
    faulty = F.coalesce(F.col("batch_id").between(first_batch, last_batch), F.lit(False))
    parts = list(LAKE_PARTITION_COLUMNS)
    touched = [r.asDict() for r in read_lake(spark, lake_root).where(faulty).select(*parts).distinct().collect()]
    if touched:
        rows = spark.read.schema(LAKE_SCHEMA).option("basePath", lake_root).parquet(
            *[partition_path(spark, lake_root, values) for values in touched])
        keep_only(rows.where(~faulty), lake_root, parts, touched)


def recompute_keys(spark: SparkSession, lake_root: str, report_path: str, keys: DataFrame) -> None:
    """Replace all report rows of the given keys by what the lake gives for them now, if anything."""
    days = sorted(r[0] for r in keys.select("traffic_date").distinct().collect())
    if not days:
        return
    affected = _renamed_keys(keys, REPORT_KEYS, "_k_")
    match = _null_safe(REPORT_KEYS, "_k_")
    new = daily_traffic(read_partitions(spark, lake_root, [(t, day) for t in REPORT_TYPES for day in days]))
    stored = read_partitioned(spark, report_path, REPORT_SCHEMA).where(F.col("traffic_date").isin(days))
    rows = stored.join(affected, match, "left_anti").unionByName(new.join(affected, match, "left_semi"))
    keep_only(rows, report_path, "traffic_date", [{"traffic_date": day} for day in days])


def roll_back_batches(spark: SparkSession, lake_root: str, report_path: str, log_root: str,
                      first_batch: int, last_batch: int) -> None:
    """Remove every lake row of the batches from ``first_batch`` to ``last_batch`` and repair the report.

    Rows of other batches stay as often as they were, and an event that such a
    batch delivered too still counts. Report rows of other keys stay unchanged.
    ``log_root`` keeps the affected keys. No other job may write the lake or
    the report at the same time.
    """
    finish_interrupted(spark, lake_root, LAKE_PARTITION_COLUMNS)
    finish_interrupted(spark, report_path, "traffic_date")
    faulty = read_lake(spark, lake_root).where(F.col("batch_id").between(first_batch, last_batch))
    keys = _note_keys(faulty, f"{log_root.rstrip('/')}/{first_batch}-{last_batch}")
    remove_batches(spark, lake_root, first_batch, last_batch)
    recompute_keys(spark, lake_root, report_path, keys)


_FAULTY_SQL = "batch_id BETWEEN 1710460800000 AND 1710547199999"
_TYPES_SQL = ", ".join(f"'{name}'" for name in REPORT_TYPES)
_IS_AFFECTED_SQL = ("EXISTS (SELECT 1 FROM k WHERE " + " AND ".join(f"k.{c} IS NOT DISTINCT FROM r.{c}" for c in REPORT_KEYS) + ")")
# The report after the batches of 2024-03-15 (UTC) are rolled back.
LAKE_BATCH_ROLLBACK_SQL = (
    f"WITH k AS (SELECT DISTINCT {int_id_sql('app')} AS application_id, {int_id_sql('site')} AS site_id, "
    f"\"timestamp\" AS traffic_date FROM ui_lake WHERE {_FAULTY_SQL} AND event IN ({_TYPES_SQL}) AND \"timestamp\" IS NOT NULL) "
    f"SELECT {REPORT_COLUMNS_SQL} FROM traffic_report r WHERE NOT {_IS_AFFECTED_SQL} UNION ALL "
    f"SELECT {REPORT_COLUMNS_SQL} FROM ({daily_traffic_sql('TRUE', f'(SELECT * FROM ui_lake WHERE NOT {_FAULTY_SQL})')}) r "
    f"WHERE {_IS_AFFECTED_SQL}")
