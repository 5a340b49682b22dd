"""Keyed tables fed by streams, kept as mergeable changes.

Each micro-batch adds one small change table, ``<table>/changes/batch_id=<id>``,
and overwrites it on a replay. Changes merge in any order (sums, minima, joined
intervals), so the current table is the merge of all finished changes. Every so
many micro-batches the changes of a checkpoint are folded into one table, so a
read opens the newest fold and what came after it, not the whole history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sitepulse.sources.landing import committed_batch_dirs

Merge = Callable[[DataFrame], DataFrame]


def _batches(spark: SparkSession, table_root: str, part: str) -> dict[int, str]:
    dirs = committed_batch_dirs(spark, f"{table_root.rstrip('/')}/{part}")
    return {int(d.rsplit("=", 1)[1]): d for d in dirs}


def _checkpoint(batch_id: int) -> int:
    """Batch ids hold their checkpoint's id above the micro-batch number."""
    return batch_id >> 32


def _current_dirs(spark: SparkSession, table_root: str) -> tuple[dict[int, str], dict[int, str]]:
    """The newest fold of each checkpoint, and the changes that no fold holds yet."""
    folds = _batches(spark, table_root, "folded")
    newest = {_checkpoint(i): i for i in sorted(folds)}
    changes = {i: d for i, d in _batches(spark, table_root, "changes").items() if i > newest.get(_checkpoint(i), -1)}
    return {i: folds[i] for i in newest.values()}, changes


def write_changes(changes: DataFrame, batch_id: int, table_root: str, merge: Merge, fold_every: int = 100) -> None:
    """Add one micro-batch's changes; fold once ``fold_every`` of its checkpoint's changes are open."""
    spark, root = changes.sparkSession, table_root.rstrip("/")
    changes.write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")
    folds, later = _current_dirs(spark, root)
    own = [d for i, d in later.items() if _checkpoint(i) == _checkpoint(batch_id)]
    if len(own) >= fold_every:
        own += [d for i, d in folds.items() if _checkpoint(i) == _checkpoint(batch_id)]
        merge(spark.read.schema(changes.schema).parquet(*own)).write.mode("overwrite").parquet(
            f"{root}/folded/batch_id={batch_id}")


def read_current(spark: SparkSession, table_root: str, merge: Merge, schema: T.StructType) -> DataFrame:
    """The table as of the last finished micro-batch."""
    folds, changes = _current_dirs(spark, table_root)
    dirs = [*folds.values(), *changes.values()]
    if not dirs:
        return spark.createDataFrame([], schema)
    return merge(spark.read.schema(schema).parquet(*dirs)).select(*schema.fieldNames())
