"""Which stored batches hold stream positions of a given range.

Every batch leaves an entry per topic partition, an empty folder named
``<root>/_positions/<topic>/<partition>/<offsets, by the million>/<batch id>_<first>_<last>``.
A micro-batch looks only into the folders of its own offsets, so it neither lists
nor opens the rest of the history, however long that is.

Entries are written before the batch's rows. Until the batch has its completion
marker they mean nothing, and a repeated micro-batch writes the same ones again.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.sinks.lake import _Fs
from sitepulse.sources.landing import committed_batch_dirs, path_exists

INDEX = "_positions"
OFFSETS_PER_FOLDER = 1_000_000
TopicRange = tuple[str, int, int, int]


def topic_ranges(records: DataFrame) -> list[TopicRange]:
    """(topic, partition, first offset, last offset) of the records: one row per topic partition."""
    return [tuple(r) for r in records.groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset"), F.max("kafka_offset")).collect()]


def _folders(root: str, topic: str, partition: int, first: int, last: int) -> Iterable[str]:
    for part in range(first // OFFSETS_PER_FOLDER, last // OFFSETS_PER_FOLDER + 1):
        yield f"{root.rstrip('/')}/{INDEX}/{quote(topic, safe='')}/{partition}/{part}"


def add_entries(spark: SparkSession, root: str, batch_id: int, ranges: list[TopicRange]) -> None:
    """Note which positions a batch holds."""
    fs = _Fs(spark, root)
    for topic, partition, first, last in ranges:
        for folder in _folders(root, topic, partition, first, last):
            fs.fs.mkdirs(fs.path(f"{folder}/{batch_id}_{first}_{last}"))


def overlapping_batches(spark: SparkSession, root: str, ranges: list[TopicRange]) -> set[int]:
    """Batches with entries that overlap any of the ranges."""
    fs, found = _Fs(spark, root), set()
    for topic, partition, first, last in ranges:
        for folder in _folders(root, topic, partition, first, last):
            for entry in fs.list_dirs(folder):
                batch_id, low, high = map(int, entry.split("_"))
                if low <= last and high >= first:
                    found.add(batch_id)
    return found


def index_stored_batches(spark: SparkSession, roots: list[str]) -> None:
    """Write the entries of batches stored before there was an index; does nothing once there is one."""
    if path_exists(spark, f"{roots[0].rstrip('/')}/{INDEX}"):
        return
    for root in roots:
        dirs = committed_batch_dirs(spark, root)
        if dirs:
            stored = spark.read.option("basePath", root).parquet(*dirs).groupBy("batch_id", "topic", "kafka_partition").agg(
                F.min("kafka_offset"), F.max("kafka_offset"))
            for batch_id, *held in stored.toLocalIterator():
                add_entries(spark, roots[0], batch_id, [tuple(held)])
