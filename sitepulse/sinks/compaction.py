"""Lake compaction: rewrite partitions into few large files, swapping each atomically.

The lake is a partitioned catalog table. Compaction writes every partition's
rows once into a fresh folder, with at most one file per ``target_file_mb`` of
the partition's data, then points each catalog partition at its new folder
with ``ALTER TABLE ... PARTITION ... SET LOCATION``. That swap is one metadata
update, so readers of the table see a partition either before or after its
rewrite, never missing or twice. Rows are neither deduplicated nor changed.
The old folders are left in place for readers that are still scanning them;
removing them after a retention period is an operations step. From then on, jobs
on the lake name the table, so that they find each partition where it is now.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.schema import LAKE_SCHEMA
from sitepulse.sinks.lake_table import partition_spec, sql_literal
from sitepulse.sinks.partitions import partition_path

# Stored bytes that a task rewrites on average; as shuffled rows they are several times larger.
BYTES_PER_TASK = 16 * 1024 * 1024


def register_lake_table(spark: SparkSession, table: str, lake_root: str,
                        partition_cols: Sequence[str] = ("eventType", "eventDate")) -> None:
    """Register a partitioned Parquet lake folder as a catalog table and discover its partitions."""
    data_cols = [f for f in LAKE_SCHEMA.fields if f.name not in partition_cols]
    part_fields = [f for f in LAKE_SCHEMA.fields if f.name in partition_cols]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols + part_fields)
    spark.sql(
        f"CREATE TABLE {table} ({ddl}) USING parquet PARTITIONED BY "
        f"({', '.join(partition_cols)}) LOCATION '{lake_root}'"
    )
    spark.sql(f"MSCK REPAIR TABLE {table}")


def _partition_files(lake: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Files, bytes and a fingerprint of the file names of each partition, from file metadata alone."""
    files = lake.select(*cols, F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_size").alias("_size"))
    return files.distinct().groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_now"), F.sum("_size").alias("_bytes"), F.bit_xor(F.xxhash64("_path")).alias("_names"))


def _within(col: str, values: set) -> Column:
    """Whether a partition column has one of the values, as a filter that prunes partitions."""
    found = F.col(col).isin(*[v for v in values if v is not None])
    return found | F.col(col).isNull() if None in values else found


def compact_table(spark: SparkSession, table: str, location: str, target_file_mb: int = 128,
                  partition_cols: Sequence[str] = ("eventType", "eventDate")) -> str:
    """Compact the fragmented partitions of ``table``; returns the folder holding the new files.

    A partition's target is ``ceil(bytes / target_file_mb)`` files by the size
    of its own files. Only partitions holding more files than their target are
    read and rewritten, so repeated runs over a long history touch only new,
    fragmented days. Rows are spread over a partition's files by their position
    in the scan, so a partition holding a third of the lake, or millions of
    copies of one row, still splits evenly across tasks. A partition that gets
    new files during the run keeps its old ones, and the next run compacts it.
    """
    cols, target = list(partition_cols), target_file_mb * 1024 * 1024
    spark.catalog.refreshTable(table)
    lake = spark.table(table)
    # One row per partition: the catalog already lists every partition on the
    # driver, so this list is bounded by metadata the driver holds anyway.
    fragmented, size = {}, 0
    for r in _partition_files(lake, cols).collect():
        want = max(1, math.ceil(r["_bytes"] / target))
        if r["_now"] > want:
            fragmented[tuple(r[c] for c in cols)] = (want, r["_names"])
            size += r["_bytes"]
    if not fragmented:
        return ""
    schema = ", ".join(f"_p_{c} {lake.schema[c].dataType.simpleString()}" for c in cols) + ", _files long"
    plan = spark.createDataFrame([(*values, want) for values, (want, _) in fragmented.items()], schema)
    touched = reduce(lambda a, b: a & b, [_within(c, {values[i] for values in fragmented}) for i, c in enumerate(cols)])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col("_p_" + c)) for c in cols])
    # Broadcast, as a join by partition would first send each partition's rows to one task.
    tagged = lake.where(touched).join(F.broadcast(plan), cond).withColumn(
        "_bucket", F.pmod(F.monotonically_increasing_id(), F.col("_files")))
    out = f"{location.rstrip('/')}/_compacted/{uuid.uuid4().hex[:16]}"
    data_cols = [c for c in lake.columns if c not in cols]
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(size / BYTES_PER_TASK))
    (tagged.repartition(tasks, *cols, "_bucket").select(*data_cols, *cols)
        .write.partitionBy(*cols).parquet(out))
    spark.catalog.refreshTable(table)
    for r in _partition_files(spark.table(table).where(touched), cols).collect():
        values = tuple(r[c] for c in cols)
        if values in fragmented and fragmented[values][1] == r["_names"]:
            named = dict(zip(cols, values))
            spark.sql(f"ALTER TABLE {table} {partition_spec(named)} "
                      f"SET LOCATION {sql_literal(partition_path(spark, out, named))}")
    return out


def partition_file_counts(spark: SparkSession, table: str,
                          partition_cols: Sequence[str] = ("eventType", "eventDate")) -> DataFrame:
    """Files per partition as the table reads them now."""
    df = spark.table(table).select(*partition_cols, F.input_file_name().alias("_f"))
    return df.groupBy(*partition_cols).agg(F.count_distinct("_f").alias("files"))
