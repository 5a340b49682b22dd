"""Aligning per-metric tables on shared keys, keeping keys present in any table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.operators.merge import _null_safe


def align_on_keys(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer alignment of key-unique tables, NULL key parts matching NULL.

    Equivalent to a chain of null-safe full outer joins, planned as one
    concatenation and one grouping: a single shuffle on the keys instead of
    one per join, partial aggregation before it, and key columns that never
    lose their value when a table lacks the key. Each non-key column must
    come from exactly one table, and keys must be unique within each table.
    """
    value_cols: list[str] = []
    for t in tables:
        for c in t.columns:
            if c not in keys:
                if c in value_cols:
                    raise ValueError(f"column {c} appears in more than one table")
                value_cols.append(c)
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return stacked.groupBy(*keys).agg(*[F.max(c).alias(c) for c in value_cols])


def full_outer_join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Null-safe full outer equi-join that keeps one value per key column.

    NULL key parts match NULL, and a key present on one side only keeps its
    value. Both sides shuffle on the keys; prefer :func:`align_on_keys` when
    many tables are aligned, since it needs a single shuffle for all of them.
    """
    renamed = right.select(*[F.col(c).alias("_r_" + c) if c in keys else F.col(c) for c in right.columns])
    joined = left.join(renamed, _null_safe(keys, "_r_"), "full")
    merged = [F.coalesce(F.col(k), F.col("_r_" + k)).alias(k) for k in keys]
    others = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
    return joined.select(*merged, *others)
