"""Replay of quarantined stream records after a fix of the decoder.

Records that are readable by now land as one batch, and leave the quarantine in
the same moment. Two things are written, in this order:

* ``<quarantine>/_recovered/batch_id=<id>``: the positions of the recovered records;
* ``<landing>/batch_id=<id>``: their events, complete once the folder has its marker.

Positions count as recovered only if their landing batch is complete. So a stop
at any point leaves each record either in the quarantine or landed, and the
next replay takes up those that are left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sitepulse.functions.decode import explode_events, with_decoded
from sitepulse.schema import MESSAGE_SCHEMA, POSITION_COLUMNS
from sitepulse.sources.landing import marked_batches, read_committed_dirs

POSITION = list(POSITION_COLUMNS)
POSITION_SCHEMA = T.StructType([MESSAGE_SCHEMA[name] for name in POSITION])
QUARANTINE_SCHEMA = T.StructType(
    [MESSAGE_SCHEMA[name] for name in (*POSITION, "received_at", "value")] + [T.StructField("reason", T.StringType())])


def read_quarantine(spark: SparkSession, quarantine_root: str, landing_root: str) -> DataFrame:
    """Stream records still in quarantine: position, arrival time, raw text and reason.

    Bad lines of text files have no position and are not among them.
    """
    bad = read_committed_dirs(spark, quarantine_root, QUARANTINE_SCHEMA).where("topic IS NOT NULL")
    recovered = marked_batches(spark, f"{quarantine_root.rstrip('/')}/_recovered")
    landed = [recovered[i] for i in sorted(recovered.keys() & marked_batches(spark, landing_root).keys())]
    if not landed:
        return bad
    return bad.join(spark.read.schema(POSITION_SCHEMA).parquet(*landed), POSITION, "left_anti")


def replay_quarantine(spark: SparkSession, quarantine_root: str, landing_root: str) -> int | None:
    """Decode quarantined records again and land those without a fault; returns the id of their batch, if any.

    Beyond what the ingest accepts, the integer fields may be JSON strings of
    digits. An array is recovered only as a whole. One replay may run at a time.
    """
    decoded = with_decoded(read_quarantine(spark, quarantine_root, landing_root), digit_strings=True)
    events = explode_events(decoded, keep=POSITION)
    batch_id = uuid.uuid4().int >> 66
    positions = f"{quarantine_root.rstrip('/')}/_recovered/batch_id={batch_id}"
    events.select(POSITION).distinct().write.parquet(positions)
    if spark.read.schema(POSITION_SCHEMA).parquet(positions).isEmpty():
        return None
    events.write.parquet(f"{landing_root.rstrip('/')}/batch_id={batch_id}")
    return batch_id
