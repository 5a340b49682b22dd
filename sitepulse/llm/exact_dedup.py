"""Exact duplicates among documents that arrive as a stream.

A streaming query groups texts by digest. Its keyed state lies on disk (RocksDB)
and never expires, so a text is recognised however long ago its first copy came.
The state holds no texts: for every digest it keeps the number of copies, the id
of the document that stays, and the file and row where that document lies.

Where a digest was seen before, the digest alone doesn't decide: the whole texts
are compared with the text of the document that stays. Texts that differ in spite
of equal digests become groups of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sitepulse.llm.tables import read_table, written
from sitepulse.session import new_work_dir, table_path
from sitepulse.sinks.keyed import read_current, write_changes
from sitepulse.streaming.ingest import start_with_state_partitions

BYTES_PER_STATE_PARTITION = 4 << 30
WHITE_SPACE = r"[\x20\x09-\x0D]+"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Otherwise each state partition reserves megabytes of disk beyond what it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# ``least_id`` is the bitwise complement of an id: the greatest one belongs to the smallest id.
PLACE = T.StructType().add("n_chars", "integer").add("least_id", "long").add("file", "string").add("row", "long")
GROUPS = T.StructType().add("digest", "string").add("group_size", "long").add("stays", PLACE)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _texts(docs: DataFrame, id_column: str, text_column: str, digest: Callable[[Column], Column]) -> DataFrame:
    """Id, digest, text without white space, and rank and place of each document; a null text is empty."""
    text, place = F.coalesce(F.col(text_column), F.lit("")), docs.metadataColumn("_metadata")
    bare = F.regexp_replace(text, WHITE_SPACE, "")
    return docs.select(
        F.col(id_column).cast("long").alias("id"), digest(bare).alias("digest"), bare.alias("bare"),
        F.struct(F.length(text).alias("n_chars"), F.bitwise_not(F.col(id_column).cast("long")).alias("least_id"),
                 place["file_path"].alias("file"), place["row_index"].alias("row")).alias("place"))


def _newest(changes: DataFrame) -> DataFrame:
    """The latest state of each digest; its number of copies only grows."""
    latest = changes.groupBy("digest").agg(F.max(F.struct("group_size", "stays")).alias("latest"))
    return latest.select("digest", "latest.*")


def start_deduplication(docs: DataFrame, groups_root: str, checkpoint: str, *, id_column: str = "doc_id",
                        text_column: str = "text", digest: Callable[[Column], Column] = sha256,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Group a stream of Parquet documents by text, process what is available, and stop.

    The next start with the same ``checkpoint`` goes on with the files added
    since. Each micro-batch writes the digests it touched below
    ``groups_root``; :func:`text_groups` reads them. A repeated micro-batch
    overwrites its own changes, so a stop loses and repeats nothing. The first
    start fixes the number of ``state_partitions``, each a database of its own
    on some executor's disk; it defaults to the session's shuffle partitions.
    """
    spark = docs.sparkSession
    groups = _texts(docs, id_column, text_column, digest).groupBy("digest").agg(
        F.count("*").alias("group_size"), F.max("place").alias("stays"))
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():  # read when a query starts
        spark.conf.set(key, value)
    try:
        stream = groups.writeStream.outputMode("update").foreachBatch(
            lambda changes, batch: write_changes(changes, batch, groups_root, _newest)
        ).option("checkpointLocation", checkpoint).trigger(availableNow=True)
        return start_with_state_partitions(stream, state_partitions)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def text_groups(spark: SparkSession, groups_root: str) -> DataFrame:
    """(digest, group_size, stays) of all documents seen so far."""
    return read_current(spark, groups_root, _newest, GROUPS)


def name_copies(docs: DataFrame, groups: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Which document stays for each of ``docs``: (id, keep_id, group_size, kept, digest), one row per document.

    ``docs`` are Parquet rows that the stream has seen. Texts are equal when
    they are the same without ASCII white space; a null text is an empty one.
    The longest original text stays, of those the smallest id, and of rows that
    repeat an id only one. A null id comes last. Other columns are not read.
    """
    texts = _texts(docs, id_column, text_column, digest)
    repeated = groups.where("group_size > 1")
    found = texts.join(repeated, "digest", "left").select(
        "id", F.coalesce("stays", "place").alias("stays"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        "place", "digest")

    # Copies of one text collapse within each task before they are dealt out.
    compared = texts.join(repeated, "digest").groupBy("digest", "bare").agg(
        F.bool_or(F.col("place") == F.col("stays")).alias("stays"))
    unequal = written(compared.where("NOT stays").select("digest").distinct(), "unequal_texts")
    if not unequal.isEmpty():
        apart = texts.join(unequal, "digest")
        by_text = apart.groupBy("digest", "bare").agg(F.count("*").alias("group_size"), F.max("place").alias("stays"))
        found = found.join(unequal, "digest", "left_anti").unionByName(
            apart.join(by_text, ["digest", "bare"]).select("id", "stays", "group_size", "place", "digest"))
    return found.select("id", F.bitwise_not("stays.least_id").alias("keep_id"), "group_size",
                        (F.col("place") == F.col("stays")).alias("kept"), "digest")


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays: doc_id, keep_id, group_size, kept, text_sha256."""
    docs, work = read_table(spark, root, "documents"), new_work_dir(spark, "exact_duplicates")
    # As a pattern, the path may be a single file as well as a folder.
    stream = spark.readStream.schema(docs.schema).parquet(table_path(root, "{documents}"))
    size = int(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    start_deduplication(stream, f"{work}/groups", f"{work}/checkpoint",
                        state_partitions=8 + size // BYTES_PER_STATE_PARTITION).awaitTermination()
    found = name_copies(docs, text_groups(spark, f"{work}/groups"))
    return found.withColumnsRenamed({"id": "doc_id", "digest": "text_sha256"})
