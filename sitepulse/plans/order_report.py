"""The daily order report, kept current with new landing folders alone.

Orders change after they were reported: one paid yesterday may be refunded
today. The report is therefore kept as changes that add up. A run looks up the
earlier state of just those orders that its folders mention, takes their old
values out of the report and adds the new ones.

Below the report's folder lie three tables, and each run adds one part to each, in
this order:

* ``steps``: the landing batches that the run takes up;
* ``report``: the run's change of every group's totals;
* ``orders``: the new states of the orders it saw.

A run counts as done once its order states are complete. The next run repeats
one that stopped earlier with the same batches, which writes the same parts
again. So every batch counts exactly once, in whatever order batches arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.plans.orders import ORDER_REPORT_KEYS, ORDER_STATE_COLUMNS, latest_order_state, order_groups
from sitepulse.schema import ORDER_SCHEMA
from sitepulse.sinks.keyed import read_current, write_changes
from sitepulse.sources.landing import marked_batches, read_batches

STATE_SCHEMA = T.StructType([ORDER_SCHEMA[name] for name in ORDER_STATE_COLUMNS])
AMOUNT = T.DecimalType(22, 2)
TOTALS = ("orders", "paid_orders", "paid_values", "paid_amount")
TOTALS_SCHEMA = T.StructType([
    T.StructField("site_id", T.IntegerType()), T.StructField("application_id", T.IntegerType()),
    T.StructField("order_date", T.DateType()), T.StructField("currency", T.StringType()),
    *[T.StructField(name, AMOUNT if name == "paid_amount" else T.LongType()) for name in TOTALS],
])


def _add_up(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*ORDER_REPORT_KEYS).agg(
        *[F.sum(name).cast(TOTALS_SCHEMA[name].dataType).alias(name) for name in TOTALS])


def totals_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """What changes in each group's totals when orders move from their states ``before`` to those ``after``."""
    paid = F.col("status") == F.lit("paid")

    def signed(state: DataFrame, sign: int) -> DataFrame:
        return order_groups(state).select(
            *ORDER_REPORT_KEYS, F.lit(sign).cast("long").alias("orders"),
            F.when(paid, F.lit(sign)).otherwise(0).cast("long").alias("paid_orders"),
            F.when(paid & F.col("amount").isNotNull(), F.lit(sign)).otherwise(0).cast("long").alias("paid_values"),
            F.when(paid & F.col("amount").isNotNull(), F.col("amount") * sign).otherwise(0).cast(AMOUNT).alias("paid_amount"))

    changed = _add_up(signed(before, -1).unionAll(signed(after, 1)))
    return changed.where(" OR ".join(f"{name} != 0" for name in TOTALS))


def _take_up(spark: SparkSession, landing_root: str, report_root: str, step: int, dirs: list[str]) -> None:
    """Write one run's parts of the report and of the order states."""
    new = read_batches(spark, landing_root, dirs, ORDER_SCHEMA).select(*ORDER_STATE_COLUMNS)
    stored = read_current(spark, f"{report_root}/orders", latest_order_state, STATE_SCHEMA)
    before = stored.join(new.select("order_id").distinct(), "order_id", "left_semi")
    after = latest_order_state(before.select(*ORDER_STATE_COLUMNS).unionAll(new))
    write_changes(totals_change(before, after), step, f"{report_root}/report", _add_up)
    write_changes(latest_order_state(new), step, f"{report_root}/orders", latest_order_state)


def refresh_order_report(spark: SparkSession, landing_root: str, report_root: str) -> int:
    """Bring the report under ``report_root`` up to date; returns how many landing batches were taken up.

    Only ``batch_id=<id>`` folders with a completion marker are read, each in
    one run. Unmarked ones wait for a later run.
    """
    root, folders = report_root.rstrip("/"), marked_batches(spark, landing_root)
    steps = marked_batches(spark, f"{root}/steps")
    planned = read_batches(spark, f"{root}/steps", list(steps.values()), T.StructType().add("landed", "long").add("batch_id", "long"))
    by_step: dict[int, list[int]] = {}
    for landed, step in planned.collect():  # one row per landing batch, as in the listing of their folders
        by_step.setdefault(step, []).append(landed)
    taken = 0
    for step in sorted(by_step.keys() - marked_batches(spark, f"{root}/orders/changes").keys()):
        _take_up(spark, landing_root, root, step, [folders[i] for i in by_step[step]])
        taken += len(by_step[step])
    new = sorted(folders.keys() - {i for ids in by_step.values() for i in ids})
    if new:
        step = max(by_step, default=-1) + 1
        spark.createDataFrame([(i,) for i in new], "landed long").coalesce(1).write.mode("overwrite").parquet(
            f"{root}/steps/batch_id={step}")
        _take_up(spark, landing_root, root, step, [folders[i] for i in new])
    return taken + len(new)


def read_order_report(spark: SparkSession, report_root: str) -> DataFrame:
    """The report as of the last finished run: groups that still have orders, with NULL where no paid order has an amount."""
    totals = read_current(spark, f"{report_root.rstrip('/')}/report", _add_up, TOTALS_SCHEMA)
    return totals.where("orders > 0").select(
        *ORDER_REPORT_KEYS, "orders", "paid_orders", F.when(F.col("paid_values") > 0, F.col("paid_amount")).alias("paid_amount"))


def load_orders(spark: SparkSession, landing_root: str, lake_root: str, ledger_root: str, report_root: str) -> None:
    """Append new marked landing folders to the order lake, then bring the daily order report up to date."""
    from sitepulse.plans.summary import organise_stream_landing

    organise_stream_landing(spark, landing_root, lake_root, ledger_root, "orders")
    refresh_order_report(spark, landing_root, report_root)
