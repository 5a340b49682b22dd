"""Whole-row deduplication of UI events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sitepulse.schema import EVENT_FIELDS


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per distinct combination of the 17 event fields.

    NULL equals NULL and text compares exactly, so ``"20"``/``"020"`` or
    ``"web"``/``"web "`` stay distinct; lineage columns (``batch_id``,
    positions, partition columns) are ignored. Rows sharing a uuid but
    differing elsewhere are all kept.

    Spark plans this as a hash aggregate on all 17 columns with a map-side
    partial step, so repeated copies collapse inside each task before the
    shuffle; a single event copied millions of times reaches its reducer as
    at most one row per map task. Hashing every field spreads hot sites
    evenly over the shuffle partitions.
    """
    return events.select(*EVENT_FIELDS).dropDuplicates()
