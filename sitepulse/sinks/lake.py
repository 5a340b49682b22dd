"""Organising committed landing batches into partitioned lakes, exactly once.

A run moves the rows of committed, not yet loaded batches into the lake:

1. **plan**: the ready batch ids minus those in the ledger; the run's intent
   (its id and batch ids) is written under ``<ledger>/pending``;
2. **stage**: the rows are written once, partitioned like the lake, under
   ``<lake>/_staging/<run>``; the writer's ``_SUCCESS`` marks the stage whole;
3. **publish**: each staged file is renamed into its lake partition under a
   name that starts with the run id, so a file is never published twice;
4. **commit**: the batch ids are appended to the ledger under
   ``<ledger>/committed``.

Every run first recovers earlier runs that stopped between stage and commit:
a whole stage is published (remaining files only) and committed; an
incomplete stage is ignored and its batches load again. So a batch enters the
lake exactly once, whatever point a run stopped at, and a rerun with no new
batches changes nothing. Lake readers skip ``_``-prefixed folders, so staged
files are never read as lake data.
"""

from __future__ import annotations

import uuid
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.functions.dates import utc_date
from sitepulse.schema import LAKE_SCHEMA, ORDER_SCHEMA
from sitepulse.sinks.lake_table import partition_locations
from sitepulse.sources.landing import committed_batches, path_exists

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("run_id", T.StringType(), True),
])

ORDER_LAKE_SCHEMA = T.StructType(ORDER_SCHEMA.fields + [T.StructField("orderDate", T.DateType(), True)])


def ui_partition_columns() -> dict[str, Column]:
    """``eventType`` is the raw event name and ``eventDate`` the event day."""
    return {"eventType": F.col("event"), "eventDate": F.col("timestamp")}


def order_partition_columns() -> dict[str, Column]:
    """``orderDate`` is the UTC calendar day of ``createdAt``."""
    return {"orderDate": utc_date("createdAt")}


class _Fs:
    """Thin access to the Hadoop file system of a path (listing and renames)."""

    def __init__(self, spark: SparkSession, path: str):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self.path(path).getFileSystem(self.conf)

    def path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def list_dirs(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p)) if s.isDirectory()]

    def data_files(self, root: str) -> list[str]:
        """Relative paths of data files below ``root`` (markers and hidden files skipped)."""
        base = self.fs.makeQualified(self.path(root)).toString().rstrip("/")
        it = self.fs.listFiles(self.path(root), True)
        out = []
        while it.hasNext():
            full = it.next().getPath().toString()
            rel = full[len(base) + 1:]
            name = rel.rsplit("/", 1)[-1]
            if not name.startswith(("_", ".")):
                out.append(rel)
        return out

    def rename(self, src: str, dst: str) -> None:
        parent = self.path(dst).getParent()
        self.fs.mkdirs(parent)
        if not self.fs.rename(self.path(src), self.path(dst)):
            raise OSError(f"could not rename {src} to {dst}")


def _ledger_dir(ledger_root: str, state: str) -> str:
    return f"{ledger_root.rstrip('/')}/{state}"


def read_ledger(spark: SparkSession, ledger_root: str) -> DataFrame:
    """Batches already loaded: one row per batch id and the run that loaded it."""
    path = _ledger_dir(ledger_root, "committed")
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def _write_ledger(df: DataFrame, ledger_root: str, state: str, run_id: str) -> None:
    (df.select(F.col("batch_id").cast("long"), F.lit(run_id).alias("run_id"))
       .coalesce(1).write.mode("overwrite")
       .parquet(f"{_ledger_dir(ledger_root, state)}/run={run_id}"))


def plan_run(spark: SparkSession, ready_ids: DataFrame, ledger_root: str) -> tuple[str, DataFrame] | None:
    """Record the intent of a run over the ready batches not yet in the ledger.

    Returns the run id and its batch ids, or None when nothing is new.
    """
    new_ids = ready_ids.select("batch_id").distinct().join(
        read_ledger(spark, ledger_root).select("batch_id"), "batch_id", "left_anti"
    )
    if new_ids.isEmpty():
        return None
    run_id = f"{uuid.uuid4().hex[:16]}"
    _write_ledger(new_ids, ledger_root, "pending", run_id)
    planned = spark.read.schema(LEDGER_SCHEMA).parquet(f"{_ledger_dir(ledger_root, 'pending')}/run={run_id}")
    return run_id, planned.select("batch_id")


def stage_run(rows: DataFrame, batch_ids: DataFrame, lake_root: str, run_id: str,
              partitions: dict[str, Column]) -> None:
    """Write the run's rows once, partitioned like the lake, into its staging folder.

    Rows are rebalanced on the partition columns so that each lake partition
    gets few, evenly sized files; adaptive execution splits hot partitions.
    """
    picked = rows.join(batch_ids, "batch_id", "left_semi").select(*rows.columns)
    staged = picked.withColumns(partitions)
    cols = list(partitions)
    # A fresh folder per run, written with the plain commit protocol, which
    # leaves the _SUCCESS marker recovery relies on.
    (staged.hint("rebalance", *cols).write.mode("errorifexists").partitionBy(*cols)
        .parquet(f"{lake_root.rstrip('/')}/_staging/{run_id}"))


def publish_run(spark: SparkSession, lake_root: str, run_id: str, table: str | None = None) -> int:
    """Rename every staged file of a run into its lake partition; returns files moved.

    Files already moved by an earlier attempt are no longer in the stage, so
    publishing again moves only the rest. With a catalog ``table`` over the
    lake, files go to where the table has each partition now, which a
    compaction may have changed, and new partitions are added to it.
    """
    fs, root = _Fs(spark, lake_root), lake_root.rstrip("/")
    stage = f"{root}/_staging/{run_id}"
    files = [rel.rpartition("/") for rel in fs.data_files(stage)]
    folders = {folder: f"{root}/{folder}" if folder else root for folder, _, _ in files}
    if table:
        folders = partition_locations(spark, table, folders)
    for folder, slash, name in files:
        fs.rename(f"{stage}/{folder}{slash}{name}", f"{folders[folder]}/{run_id}-{name}")
    if table:
        spark.catalog.refreshTable(table)
    return len(files)


def commit_run(spark: SparkSession, ledger_root: str, run_id: str) -> None:
    """Append the run's batch ids to the ledger."""
    planned = spark.read.schema(LEDGER_SCHEMA).parquet(f"{_ledger_dir(ledger_root, 'pending')}/run={run_id}")
    _write_ledger(planned, ledger_root, "committed", run_id)


def recover(spark: SparkSession, lake_root: str, ledger_root: str, table: str | None = None) -> list[str]:
    """Finish runs that staged their rows completely but did not commit."""
    fs = _Fs(spark, ledger_root)
    pending = {d.split("=", 1)[1] for d in fs.list_dirs(_ledger_dir(ledger_root, "pending")) if "=" in d}
    # A stop while the ledger entry is written leaves its folder without the marker.
    folder = _ledger_dir(ledger_root, "committed")
    committed = {d.split("=", 1)[1] for d in fs.list_dirs(folder) if "=" in d and fs.exists(f"{folder}/{d}/_SUCCESS")}
    finished = []
    for run_id in sorted(pending - committed):
        stage = f"{lake_root.rstrip('/')}/_staging/{run_id}"
        if fs.exists(f"{stage}/_SUCCESS"):
            publish_run(spark, lake_root, run_id, table)
            commit_run(spark, ledger_root, run_id)
            finished.append(run_id)
    return finished


def organise(spark: SparkSession, rows: DataFrame, ready_ids: DataFrame, lake_root: str,
             ledger_root: str, partitions: dict[str, Column], table: str | None = None) -> list[str]:
    """Load the rows of ready, not yet loaded batches into the lake; returns run ids committed.

    Name the catalog ``table`` of a lake that is compacted, see :func:`publish_run`.
    """
    done = recover(spark, lake_root, ledger_root, table)
    planned = plan_run(spark, ready_ids, ledger_root)
    if planned is None:
        return done
    run_id, batch_ids = planned
    stage_run(rows, batch_ids, lake_root, run_id, partitions)
    publish_run(spark, lake_root, run_id, table)
    commit_run(spark, ledger_root, run_id)
    return done + [run_id]


def organise_ui_events(spark: SparkSession, landed: DataFrame, batches: DataFrame,
                       lake_root: str, ledger_root: str, table: str | None = None) -> list[str]:
    """Move committed 'ui' landing batches into the event lake (eventType/eventDate)."""
    return organise(spark, landed, committed_batches(batches, "ui"), lake_root, ledger_root,
                    ui_partition_columns(), table)


def organise_orders(spark: SparkSession, landed: DataFrame, batches: DataFrame,
                    lake_root: str, ledger_root: str, table: str | None = None) -> list[str]:
    """Move committed 'orders' landing batches into the order lake (orderDate)."""
    return organise(spark, landed, committed_batches(batches, "orders"), lake_root, ledger_root,
                    order_partition_columns(), table)


def write_lake(rows: DataFrame, lake_root: str, partitions: dict[str, Column] | None = None,
               mode: str = "errorifexists") -> None:
    """Write event rows as a lake (used to start a lake from an existing table)."""
    parts = partitions or ui_partition_columns()
    cols = list(parts)
    (rows.withColumns(parts).hint("rebalance", *cols).write.mode(mode).partitionBy(*cols)
        .parquet(lake_root))


def read_lake(spark: SparkSession, lake_root: str, schema: T.StructType = LAKE_SCHEMA) -> DataFrame:
    """The lake with its partition columns, typed by ``schema``.

    Partition columns stay as stored, so filters on them prune partitions.
    A missing lake reads as an empty frame with the same columns.
    """
    if not path_exists(spark, lake_root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(lake_root)


def with_event_type_text(lake: DataFrame) -> DataFrame:
    """Report ``eventType`` as the event name for rows whose name is empty.

    A partitioned file table stores an empty partition value in its default
    (NULL) partition; this restores ``eventType = event`` for presentation.
    Apply it after filtering, since filters on the rewritten column no longer
    prune partitions.
    """
    return lake.withColumn(
        "eventType",
        F.when(F.col("eventType").isNull() & (F.col("event") == F.lit("")), F.lit("")).otherwise(
            F.col("eventType")),
    )


def read_order_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    return read_lake(spark, lake_root, ORDER_LAKE_SCHEMA)


def lake_days(lake: DataFrame) -> DataFrame:
    """Distinct non-null event days of a lake (read from partition values when partitioned)."""
    col = "eventDate" if "eventDate" in lake.columns else "timestamp"
    return lake.select(F.col(col).alias("day")).where(F.col("day").isNotNull()).distinct()
