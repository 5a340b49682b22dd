"""Reading input tables, and writing work tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.session import new_work_dir, table_path

ROWS_PER_BATCH = 1000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of long texts or vectors.

    Spark hands rows to Python in batches of 10,000 by default. With texts of
    many thousand characters that takes much memory in every task, so the
    session's batches are made smaller here.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark.read.parquet(table_path(root, name))


def written(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` under the cluster's shared checkpoint folder and read it back.

    This cuts the plan, survives lost executors, and gives Spark the table's
    real size, from which it decides whether a join can broadcast it. A caller
    that removes the table later gives it a ``path`` from ``new_work_dir``.
    """
    path = path or new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a work table that this run wrote and no result reads any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
