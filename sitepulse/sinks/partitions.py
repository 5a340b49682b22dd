"""Replacing partitions of a Parquet table without losing rows when a run stops.

The new content is first written whole under ``<table>_staging/<run>``, beside
the table, and then copied over the old partitions. A stop in between leaves the
staged copy, and the next replacement repeats it before doing anything else.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sitepulse.sinks.lake import _Fs


def _staging(path: str) -> str:
    return f"{path.rstrip('/')}_staging"


def new_stage(path: str) -> str:
    """A fresh staging folder for one run on the table at ``path``."""
    return f"{_staging(path)}/{uuid.uuid4().hex[:16]}"


def remove_stage(spark: SparkSession, stage: str) -> None:
    """Remove a folder that this run got from :func:`new_stage`."""
    fs = _Fs(spark, stage)
    fs.fs.delete(fs.path(stage), True)


def _columns(partition_col: str | Sequence[str]) -> list[str]:
    return [partition_col] if isinstance(partition_col, str) else list(partition_col)


def _copy_stage(spark: SparkSession, stage: str, path: str, partition_col: str | Sequence[str]) -> None:
    content = f"{stage}/content"
    rows = spark.read.schema(spark.read.parquet(f"{stage}/schema").schema).parquet(content)
    cols = _columns(partition_col)
    (rows.hint("rebalance", *cols).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path))


def finish_interrupted(spark: SparkSession, path: str, partition_col: str | Sequence[str]) -> list[str]:
    """Repeat replacements that stopped after their content was staged whole; returns their run ids."""
    fs, staging = _Fs(spark, path), _staging(path)
    finished = []
    for run in sorted(fs.list_dirs(staging)):
        stage = f"{staging}/{run}"
        if fs.exists(f"{stage}/content/_SUCCESS") and not fs.exists(f"{stage}/_finished"):
            _copy_stage(spark, stage, path, partition_col)
            fs.fs.mkdirs(fs.path(f"{stage}/_finished"))
            finished.append(run)
    return finished


def replace_partitions(rows: DataFrame, path: str, partition_col: str | Sequence[str], stage: str) -> None:
    """Replace every partition that ``rows`` holds by those rows, then remove the staged copy.

    ``rows`` may be read from the partitions they replace. ``stage`` comes from
    :func:`new_stage` and may already hold other work of the same run.
    """
    spark = rows.sparkSession
    rows.limit(0).write.parquet(f"{stage}/schema")
    cols = _columns(partition_col)
    rows.hint("rebalance", *cols).write.partitionBy(*cols).parquet(f"{stage}/content")
    _copy_stage(spark, stage, path, partition_col)
    remove_stage(spark, stage)


def partition_path(spark: SparkSession, path: str, values: dict[str, object]) -> str:
    """Folder of one partition, with its values escaped as Spark writes them."""
    escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    return "/".join([path.rstrip("/"), *(
        f"{name}={'__HIVE_DEFAULT_PARTITION__' if value is None else escape(str(value))}" for name, value in values.items())])


def keep_only(rows: DataFrame, path: str, partition_col: str | Sequence[str], touched: list[dict[str, object]]) -> None:
    """Make ``rows`` the whole content of the ``touched`` partitions.

    Partitions left without rows move, as they are, to ``<path>_removed/<run>``.
    """
    spark, cols, path = rows.sparkSession, _columns(partition_col), path.rstrip("/")
    filled = {tuple(r) for r in rows.select(*cols).distinct().collect()}  # at most one row per touched partition
    if filled:
        replace_partitions(rows, path, partition_col, new_stage(path))
    fs, removed = _Fs(spark, path), f"{path}_removed/{uuid.uuid4().hex[:16]}"
    for values in touched:
        if tuple(values[c] for c in cols) not in filled and fs.exists(partition_path(spark, path, values)):
            fs.rename(partition_path(spark, path, values), partition_path(spark, removed, values))
