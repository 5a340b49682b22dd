"""Stream record sources: Kafka topics, or a folder of record files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.schema import DEFAULT_TOPICS, MESSAGE_SCHEMA, POSITION_COLUMNS


def parse_topics(topics: str | Iterable[str]) -> list[str]:
    """A comma-separated topic list (or an iterable) as a list of names."""
    if isinstance(topics, str):
        return [t.strip() for t in topics.split(",") if t.strip()]
    return list(topics)


def kafka_options(bootstrap_servers: str, topics: str | Iterable[str] = DEFAULT_TOPICS,
                  starting_offsets: str = "earliest", max_offsets: int | None = None) -> dict[str, str]:
    """Options of the Kafka source; ``max_offsets`` limits the records of one micro-batch over all topics."""
    limit = {} if max_offsets is None else {"maxOffsetsPerTrigger": str(max_offsets)}
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": ",".join(parse_topics(topics)),
            "startingOffsets": starting_offsets} | limit


def kafka_stream(spark: SparkSession, bootstrap_servers: str,
                 topics: str | Iterable[str] = DEFAULT_TOPICS,
                 starting_offsets: str = "earliest", max_offsets: int | None = None) -> DataFrame:
    """Subscribe to the topics and shape records like :data:`MESSAGE_SCHEMA`.

    A first run over a long topic history needs ``max_offsets``, or its first
    micro-batch holds all of it.

    Needs the Spark Kafka connector on the class path. The record key is kept
    as ``kafka_key`` only so that the frame matches stored message tables;
    :func:`record_values` drops it.
    """
    options = kafka_options(bootstrap_servers, topics, starting_offsets, max_offsets)
    return kafka_frame_to_messages(spark.readStream.format("kafka").options(**options).load())


def kafka_frame_to_messages(raw: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to the message table's names."""
    return raw.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("kafka_key"),
        F.col("value").cast("string").alias("value"),
    )


def message_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet record files dropped into ``folder`` (message schema)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def record_values(messages: DataFrame, topics: str | Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    """Keep records of the listed topics, one per position, value as text.

    The key is dropped; the value is kept unchanged, white space included.
    A position read twice appears once. Copies of a position are identical
    records, so a whole-row distinct removes them: a hash aggregation with a
    map-side partial step that combines repeated reads before the shuffle.
    """
    wanted = parse_topics(topics)
    return (
        messages.where(F.col("topic").isin(*wanted))
        .select(*POSITION_COLUMNS, "received_at", F.col("value").cast("string").alias("value"))
        .distinct()
    )
