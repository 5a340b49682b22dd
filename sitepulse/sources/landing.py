"""Committed-batch scans: unfinished landing batches are never read as data.

Two forms of the same rule:

* a batch registry (``landing_batches``) with a ``committed`` flag per batch,
  joined to landed rows that carry their ``batch_id``;
* landing folders on a file system, one per batch, complete once the writer
  has left its ``_SUCCESS`` marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def committed_batches(batches: DataFrame, stream: str) -> DataFrame:
    """Ids of the committed batches of one stream (one row per batch)."""
    return batches.where(
        (F.col("stream") == F.lit(stream)) & F.col("committed")
    ).select("batch_id")


def committed_batch_scan(landed: DataFrame, batches: DataFrame, stream: str = "ui") -> DataFrame:
    """Landed rows of committed batches of ``stream``, every occurrence kept.

    Rows of uncommitted batches, of other streams, or with a batch id the
    registry does not know are left out. The registry holds one small row per
    five-minute batch, so the semi-join is planned as a broadcast hash join
    when its measured size is under the broadcast threshold and as a shuffle
    join otherwise.
    """
    return landed.join(committed_batches(batches, stream), "batch_id", "left_semi").select(
        *landed.columns
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_batch_dirs(spark: SparkSession, root: str) -> list[str]:
    """Child folders of a landing root that hold a ``_SUCCESS`` marker.

    One glob call lists the markers; a missing root gives no folders. The list
    holds one path per batch, not rows, so it stays small.
    """
    fs, _ = _fs(spark, root)
    jvm = spark.sparkContext._jvm
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*/_SUCCESS"))
    if statuses is None:
        return []
    return sorted(str(s.getPath().getParent().toString()) for s in statuses)


def marked_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Folders of a landing root that hold a ``_SUCCESS`` marker, by the batch id in their ``batch_id=<id>`` name."""
    names = {d: d.rstrip("/").rsplit("/", 1)[-1] for d in committed_batch_dirs(spark, root)}
    return {int(name.split("=", 1)[1]): d for d, name in names.items() if name.startswith("batch_id=")}


def read_batches(spark: SparkSession, root: str, dirs: list[str], schema: T.StructType) -> DataFrame:
    """Rows of the given ``batch_id=<id>`` folders of a landing root, with the batch id as a column.

    A folder may hold more columns than ``schema``, or none of its rows.
    """
    if not dirs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*dirs).select(*schema.fieldNames())


def read_committed_dirs(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of every committed landing folder, with the given schema.

    Without committed folders the result is empty and keeps the schema.
    """
    dirs = committed_batch_dirs(spark, root)
    if not dirs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*dirs)
