"""Stream ingest: decode UI event records and land them in marker-gated batches.

Records come from the event topics (or any stream shaped like the message
table). Each micro-batch is decoded once; its events are written to
``<landing>/batch_id=<id>`` and its bad records to ``<quarantine>/batch_id=<id>``.
The file committer writes ``_SUCCESS`` only after every file of the batch
exists, and committed-batch scans read only folders carrying it.

Exactly once: the checkpoint records which micro-batches are done, and a
restarted query re-runs an unfinished one with the same id and the same
records, overwriting that id's folders; nothing lands twice, even when a stop
fell after the files were written but before the batch was marked done. Batch
ids contain the checkpoint's own id, so several ingests can share a landing
root. A position read again is dropped by comparing the micro-batch with those
landed and quarantined batches whose offsets overlap its own. No record is dropped for
arriving late, however far behind the newest one it is.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitepulse.functions.decode import bad_records, explode_events, with_decoded
from sitepulse.schema import DEFAULT_TOPICS, POSITION_COLUMNS
from sitepulse.sources.kafka import parse_topics
from sitepulse.sources.landing import committed_batch_dirs, path_exists
from sitepulse.streaming.positions import add_entries, index_stored_batches, overlapping_batches, topic_ranges

POSITION = list(POSITION_COLUMNS)


def topic_records(messages: DataFrame, topics: str | Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    """Records of the listed topics with their position, arrival time and text; the key is dropped."""
    return messages.where(F.col("topic").isin(*parse_topics(topics))).select(
        *POSITION, "received_at", F.col("value").cast("string").alias("value")
    )


def landing_batch_id(spark: SparkSession, checkpoint: str, micro_batch: int) -> int:
    """Id of a micro-batch's folders, unique among all checkpoints: the checkpoint's id, then the batch's number."""
    found = json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]
    return (int(found.replace("-", "")[:8], 16) >> 1 << 32) + micro_batch


def unseen_rows(batch: DataFrame, batch_id: int, roots: Iterable[str], keys: list[str], range_key: str) -> DataFrame:
    """Each key of a micro-batch once, without those that other finished batches under ``roots`` hold.

    Only stored keys within the micro-batch's range of ``range_key`` are read.
    """
    spark = batch.sparkSession
    stored = {root: committed_batch_dirs(spark, root) for root in roots}
    if not any(stored.values()):
        return batch.dropDuplicates(keys)
    low, high = batch.agg(F.min(range_key), F.max(range_key)).first()
    batch = batch.dropDuplicates(keys)
    for root, dirs in stored.items():
        if low is not None and dirs:
            others = spark.read.option("basePath", root).parquet(*dirs).where(
                (F.col("batch_id") != batch_id) & F.col(range_key).between(low, high))
            batch = batch.join(others.select(keys), keys, "left_anti")
    return batch


def new_positions(batch: DataFrame, batch_id: int, roots: Iterable[str]) -> DataFrame:
    """Each position of a micro-batch once, without those that other finished batches under ``roots`` hold.

    Only batches whose offsets of some topic partition overlap those of the
    micro-batch are opened. The index of offsets lies under the first root.
    """
    spark, roots, batch = batch.sparkSession, list(roots), batch.dropDuplicates(POSITION)
    index_stored_batches(spark, roots)
    ranges = topic_ranges(batch)
    others = overlapping_batches(spark, roots[0], ranges) - {batch_id}
    add_entries(spark, roots[0], batch_id, ranges)
    for root in roots:
        folders = [f"{root.rstrip('/')}/batch_id={other}" for other in sorted(others)]
        finished = [folder for folder in folders if path_exists(spark, f"{folder}/_SUCCESS")]
        if finished:
            batch = batch.join(spark.read.parquet(*finished).select(POSITION), POSITION, "left_anti")
    return batch


def land_micro_batch(batch: DataFrame, batch_id: int, landing_root: str, quarantine_root: str) -> None:
    """Write one micro-batch: events to its landing folder, bad records to quarantine.

    An empty micro-batch writes nothing. Folders are named ``batch_id=<id>``
    after the micro-batch id, so a scan of the landing root carries the batch
    id as a column, and are overwritten on a replay.
    """
    decoded = with_decoded(new_positions(batch, batch_id, (landing_root, quarantine_root))).persist()
    try:
        events = explode_events(decoded, keep=POSITION)
        bad = bad_records(decoded, keep=POSITION + ["received_at", "value"])
        if not events.isEmpty():
            events.write.mode("overwrite").parquet(f"{landing_root.rstrip('/')}/batch_id={batch_id}")
        if not bad.isEmpty():
            bad.write.mode("overwrite").parquet(f"{quarantine_root.rstrip('/')}/batch_id={batch_id}")
    finally:
        decoded.unpersist()


def start_with_state_partitions(stream, state_partitions: int | None) -> StreamingQuery:
    """Start a stream writer, fixing the number of its shuffle partitions when given.

    A stream keeps the value of ``spark.sql.shuffle.partitions`` it started
    with, and so does any state in its checkpoint. Size it to the cluster
    rather than inherit a session default; the setting is applied only while
    the query starts.
    """
    if state_partitions is None:
        return stream.start()
    spark = SparkSession.getActiveSession()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return stream.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def start_ingest(messages: DataFrame, landing_root: str, quarantine_root: str, checkpoint: str,
                 topics: str | Iterable[str] = DEFAULT_TOPICS, processing_time: str | None = "5 minutes",
                 available_now: bool = False,
                 batch_writer: Callable[[DataFrame, int], None] | None = None,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Start the ingest query over a stream of records.

    The default trigger runs a micro-batch every five minutes;
    ``available_now`` processes what is available and stops (for catch-up runs
    and tests). ``batch_writer`` replaces :func:`land_micro_batch`, for
    example to add a notification after each batch. ``state_partitions`` sizes
    the state of a stream that keeps some (see :func:`start_with_state_partitions`).
    """
    records = topic_records(messages, topics)
    land = batch_writer or (lambda df, bid: land_micro_batch(df, bid, landing_root, quarantine_root))

    def writer(df: DataFrame, micro_batch: int) -> None:
        land(df, landing_batch_id(df.sparkSession, checkpoint, micro_batch))

    stream = records.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if available_now:
        stream = stream.trigger(availableNow=True)
    elif processing_time:
        stream = stream.trigger(processingTime=processing_time)
    return start_with_state_partitions(stream, state_partitions)


def run_ingest_to_end(spark: SparkSession, messages: DataFrame, landing_root: str, quarantine_root: str,
                      checkpoint: str, topics: str | Iterable[str] = DEFAULT_TOPICS,
                      batch_writer: Callable[[DataFrame, int], None] | None = None,
                      state_partitions: int | None = None) -> None:
    """Process every available record, then stop (a catch-up run)."""
    q = start_ingest(messages, landing_root, quarantine_root, checkpoint, topics,
                     available_now=True, batch_writer=batch_writer, state_partitions=state_partitions)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                line_separator: str | None = None) -> DataFrame:
    """Text lines of the files dropped into ``folder``, as a stream of ``value`` and the line's ``source_file``."""
    options = {"maxFilesPerTrigger": max_files_per_trigger, "lineSep": line_separator}
    reader = spark.readStream.options(**{name: value for name, value in options.items() if value})
    return reader.text(folder).select("value", F.col("_metadata.file_path").alias("source_file"))


def land_line_batch(batch: DataFrame, batch_id: int, landing_root: str, quarantine_root: str) -> None:
    """Decode one micro-batch of text lines; events land, bad lines go to quarantine.

    Both keep the line's other columns, such as its source file.
    """
    from sitepulse.plans.ingest import decode_lines

    events, bad = decode_lines(batch, keep=[name for name in batch.columns if name != "value"])
    if not events.isEmpty():
        events.write.mode("overwrite").parquet(f"{landing_root.rstrip('/')}/batch_id={batch_id}")
    if not bad.isEmpty():
        bad.write.mode("overwrite").parquet(f"{quarantine_root.rstrip('/')}/batch_id={batch_id}")


def start_line_ingest(lines: DataFrame, landing_root: str, quarantine_root: str, checkpoint: str,
                      processing_time: str | None = "5 minutes", available_now: bool = False) -> StreamingQuery:
    """Ingest a stream of text lines (file or socket source), one landing batch per micro-batch.

    Folders carry the checkpoint's own id, so several ingests, of lines or of
    stream records, can share a landing root.
    """
    def writer(df: DataFrame, micro_batch: int) -> None:
        batch_id = landing_batch_id(df.sparkSession, checkpoint, micro_batch)
        land_line_batch(df, batch_id, landing_root, quarantine_root)

    stream = lines.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if available_now:
        stream = stream.trigger(availableNow=True)
    elif processing_time:
        stream = stream.trigger(processingTime=processing_time)
    return stream.start()
