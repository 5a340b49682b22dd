"""Order state and order reports.

Orders arrive in landing batches and may be sent again later with a new
status. The current state of an order takes, from its latest batch, the
greatest non-null value of each column, and the earliest ``createdAt`` seen
over all its rows. Every part of that rule is a max or min, so merging a batch
into the state is associative and idempotent: replaying a batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.functions.dates import utc_date
from sitepulse.functions.ids import parse_int_id, strip_space
from sitepulse.plans.sql import int_id_sql
from sitepulse.sources import tables
from sitepulse.sources.landing import committed_batch_scan

STATE_COLUMNS = ("site", "app", "uuid", "amount", "currency", "status")
ORDER_REPORT_KEYS = ("site_id", "application_id", "order_date", "currency")
ORDER_STATE_COLUMNS = ("order_id",) + STATE_COLUMNS + ("createdAt", "batch_id")


def latest_order_state(rows: DataFrame) -> DataFrame:
    """One current row per order from order rows (or from earlier state rows).

    First each (order, batch) collapses to per-column maxima and the earliest
    ``createdAt``, with map-side partial aggregation; then each order keeps
    the values of its greatest batch id.
    """
    per_batch = rows.groupBy("order_id", "batch_id").agg(
        *[F.max(c).alias(c) for c in STATE_COLUMNS], F.min("createdAt").alias("createdAt")
    )
    latest = per_batch.groupBy("order_id").agg(
        F.max_by(F.struct(*STATE_COLUMNS), F.col("batch_id")).alias("s"),
        F.max("batch_id").alias("batch_id"),
        F.min("createdAt").alias("createdAt"),
    )
    return latest.select("order_id", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS],
                         "createdAt", "batch_id")


def merge_order_state(state: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Fold new order rows into a state table keyed by ``order_id``.

    The state rows are valid inputs of :func:`latest_order_state`, so the
    merge is one more application of it; merging the same rows twice gives
    the same state.
    """
    return latest_order_state(
        state.select(*ORDER_STATE_COLUMNS).unionByName(new_rows.select(*ORDER_STATE_COLUMNS))
    )


def update_order_state(spark: SparkSession, new_rows: DataFrame, state_path: str, buckets: int = 16) -> None:
    """Merge order rows into the state table at ``state_path``, keyed by ``order_id``.

    The table is partitioned by ``state_bucket``, a hash of the order id, so
    an update reads and rewrites only the buckets that receive new orders.
    Size ``buckets`` so that a bucket stays around a few hundred megabytes;
    the first update fixes the number, and later ones keep it whatever they
    are given. Merging is a max/min fold, so a rerun with the same rows leaves
    the table unchanged, and a run that stops midway loses nothing.
    """
    from sitepulse.sinks.lake import _Fs
    from sitepulse.sinks.partitions import finish_interrupted, new_stage, replace_partitions

    fs = _Fs(spark, state_path)
    fixed = [int(d.split("=")[1]) for d in fs.list_dirs(state_path) if d.startswith("_buckets=")]
    if fixed:
        buckets = fixed[0]
    else:
        fs.fs.mkdirs(fs.path(f"{state_path.rstrip('/')}/_buckets={buckets}"))
    finish_interrupted(spark, state_path, "state_bucket")
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")
    incoming = new_rows.select(*ORDER_STATE_COLUMNS).withColumn("state_bucket", bucket)
    # At most ``buckets`` values reach the driver.
    touched = [r[0] for r in incoming.select("state_bucket").distinct().collect()]
    if not touched:
        return
    cols = list(ORDER_STATE_COLUMNS)
    stored = spark.read.schema(incoming.schema).parquet(state_path).where(F.col("state_bucket").isin(*touched))
    merged = latest_order_state(stored.select(*cols).unionByName(incoming.select(*cols)))
    replace_partitions(merged.withColumn("state_bucket", bucket), state_path, "state_bucket", new_stage(state_path))


def read_order_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The current order states."""
    return spark.read.parquet(state_path).select(*ORDER_STATE_COLUMNS)


def normalised_currency():
    c = strip_space("currency")
    return F.upper(c)


def order_groups(state: DataFrame) -> DataFrame:
    """Each order's report group (site, application, UTC day and currency), status and amount."""
    return state.select(
        parse_int_id("site").alias("site_id"), parse_int_id("app").alias("application_id"),
        utc_date("createdAt").alias("order_date"), normalised_currency().alias("currency"),
        "status", "amount",
    )


def order_summary(state: DataFrame) -> DataFrame:
    """Orders, paid orders and paid amount per site, app, UTC day and currency."""
    paid = F.col("status") == F.lit("paid")
    return (
        order_groups(state)
        .groupBy(*ORDER_REPORT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(paid, F.lit(1))).alias("paid_orders"),
            F.sum(F.when(paid, F.col("amount"))).alias("paid_amount"),
        )
    )


def order_lake_revenue(lake: DataFrame, state: DataFrame) -> DataFrame:
    """Paid orders and amounts read from the order lake, beside the same from the stored order states.

    ``matches`` tells whether both agree for a site, application, day and
    currency; a difference points to batches that only one of them holds.
    """
    keys = ["site_id", "application_id", "order_date", "currency"]
    sides = []
    for current, orders, amount in ((latest_order_state(lake), "paid_orders", "paid_amount"),
                                    (state, "state_paid_orders", "state_paid_amount")):
        paid = order_summary(current).where(F.col("paid_orders") > 0)
        sides.append(paid.select(*keys, F.col("paid_orders").alias(orders), F.col("paid_amount").alias(amount)))
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*keys).agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) if c.endswith("orders") else F.max(c).alias(c)
          for c in ("paid_orders", "paid_amount", "state_paid_orders", "state_paid_amount")])
    return both.withColumn("matches", (F.col("paid_orders") == F.col("state_paid_orders"))
                           & F.col("paid_amount").eqNullSafe(F.col("state_paid_amount")))


def amount_quantiles(state: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per UTC day and currency.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks, so large groups never gather their rows in one
    place; results are amounts that occur in the group, with rank error at
    most ``1/accuracy`` of the group size.
    """
    rows = state.where(F.col("amount").isNotNull() & F.col("createdAt").isNotNull()).select(
        utc_date("createdAt").alias("order_date"), normalised_currency().alias("currency"),
        F.col("amount").cast("double").alias("amount"),
    )
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("order_date", "currency").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q")
    ).select("order_date", "currency", "orders",
             F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def status_transitions(rows: DataFrame) -> DataFrame:
    """How orders move between statuses across batches.

    Each order's status per batch follows the latest-state rule (greatest
    non-null status within the batch); consecutive batches with different
    statuses make one transition. Output: per (from_status, to_status), the
    number of transitions and of distinct orders making it. Copies within a
    batch collapse first, so each order's window holds one row per batch.
    """
    per_batch = rows.groupBy("order_id", "batch_id").agg(F.max("status").alias("status")).where(
        F.col("status").isNotNull()
    )
    w = Window.partitionBy("order_id").orderBy("batch_id")
    steps = per_batch.withColumn("from_status", F.lag("status").over(w)).where(
        F.col("from_status").isNotNull() & (F.col("from_status") != F.col("status"))
    )
    return steps.groupBy("from_status", F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")
    )


def order_session_conversion(state: DataFrame, events: DataFrame) -> DataFrame:
    """Paid orders against sessions per site, application and day.

    Site-days with sessions come from the daily report; paid orders are
    counted from the current order states by UTC order day. Both sides are
    aggregated to one row per key before the join, so the join is between
    two tables the size of the report.
    """
    from sitepulse.operators.metrics import TRAFFIC_METRICS, metric_table

    sessions = metric_table(events, TRAFFIC_METRICS[0]).where(F.col("session_count") > 0)
    paid = state.where(F.col("status") == F.lit("paid")).groupBy(
        parse_int_id("site").alias("site_id"), parse_int_id("app").alias("application_id"),
        utc_date("createdAt").alias("traffic_date"),
    ).agg(F.count(F.lit(1)).alias("paid_orders"), F.sum("amount").alias("paid_amount"))
    keys = ["site_id", "application_id", "traffic_date"]
    cond = [sessions[k].eqNullSafe(paid[k]) for k in keys]
    joined = sessions.join(paid, cond, "left").select(
        *[sessions[k] for k in keys], "session_count",
        F.coalesce(F.col("paid_orders"), F.lit(0)).cast("long").alias("paid_orders"), "paid_amount",
    )
    return joined.withColumn(
        "paid_orders_per_1000_sessions",
        F.col("paid_orders").cast("double") * F.lit(1000.0) / F.col("session_count").cast("double"),
    )


def committed_orders(spark: SparkSession, root: str) -> DataFrame:
    return committed_batch_scan(tables.order_landed(spark, root), tables.landing_batches(spark, root), "orders")


def order_latest_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every order in committed order batches."""
    return latest_order_state(committed_orders(spark, root))


def daily_order_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders and paid amounts from the current order states."""
    return order_summary(latest_order_state(committed_orders(spark, root)))


def order_status_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    """Status changes of orders across committed order batches."""
    return status_transitions(committed_orders(spark, root))


def order_session_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    """Paid orders per thousand sessions by site, application and day."""
    return order_session_conversion(latest_order_state(committed_orders(spark, root)),
                                    tables.ui_lake(spark, root))


def approx_order_amount_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate order amount quantiles per day and currency."""
    return amount_quantiles(latest_order_state(committed_orders(spark, root)))


_COMMITTED_ORDERS_SQL = (
    "SELECT * FROM order_landed WHERE batch_id IN ("
    "SELECT batch_id FROM landing_batches WHERE stream = 'orders' AND committed)"
)
ORDER_LATEST_STATE_SQL = (
    "WITH o AS (" + _COMMITTED_ORDERS_SQL + "), "
    "last AS (SELECT order_id, MAX(batch_id) AS batch_id, MIN(\"createdAt\") AS created FROM o GROUP BY 1) "
    "SELECT o.order_id, MAX(o.site) AS site, MAX(o.app) AS app, MAX(o.uuid) AS uuid, "
    "MAX(o.amount) AS amount, MAX(o.currency) AS currency, MAX(o.status) AS status, "
    "timezone('UTC', ANY_VALUE(last.created)) AS \"createdAt\", last.batch_id FROM o JOIN last "
    "ON o.order_id = last.order_id AND o.batch_id = last.batch_id GROUP BY o.order_id, last.batch_id"
)
DAILY_ORDER_SUMMARY_SQL = (
    f"SELECT {int_id_sql('site')} AS site_id, {int_id_sql('app')} AS application_id, "
    "CAST(\"createdAt\" AS DATE) AS order_date, "
    "upper(regexp_replace(currency, '^\\s+|\\s+$', '', 'g')) AS currency, COUNT(*) AS orders, "
    "COUNT(*) FILTER (WHERE status = 'paid') AS paid_orders, "
    "CAST(SUM(amount) FILTER (WHERE status = 'paid') AS DECIMAL(22, 2)) AS paid_amount "
    f"FROM ({ORDER_LATEST_STATE_SQL}) s GROUP BY 1, 2, 3, 4"
)

ORDER_STATUS_TRANSITIONS_SQL = (
    "WITH b AS (SELECT order_id, batch_id, MAX(status) AS status FROM (" + _COMMITTED_ORDERS_SQL + ") o "
    "GROUP BY 1, 2 HAVING MAX(status) IS NOT NULL), "
    "s AS (SELECT order_id, status, LAG(status) OVER (PARTITION BY order_id ORDER BY batch_id) AS from_status "
    "FROM b) SELECT from_status, status AS to_status, COUNT(*) AS transitions, "
    "COUNT(DISTINCT order_id) AS orders FROM s WHERE from_status IS NOT NULL AND from_status <> status "
    "GROUP BY 1, 2"
)

ORDER_SESSION_CONVERSION_SQL = (
    f"WITH s AS (SELECT {int_id_sql('site')} AS site_id, {int_id_sql('app')} AS application_id, "
    "\"timestamp\" AS traffic_date, CAST(SUM(\"count\") AS BIGINT) AS session_count FROM ui_lake "
    "WHERE event = 'MainEntry' GROUP BY 1, 2, 3 HAVING SUM(\"count\") > 0), "
    f"p AS (SELECT {int_id_sql('site')} AS site_id, {int_id_sql('app')} AS application_id, "
    "CAST(\"createdAt\" AS DATE) AS traffic_date, COUNT(*) AS paid_orders, "
    f"SUM(amount) AS paid_amount FROM ({ORDER_LATEST_STATE_SQL}) o WHERE status = 'paid' GROUP BY 1, 2, 3) "
    "SELECT s.site_id, s.application_id, s.traffic_date, s.session_count, "
    "CAST(COALESCE(p.paid_orders, 0) AS BIGINT) AS paid_orders, p.paid_amount, "
    "CAST(COALESCE(p.paid_orders, 0) AS DOUBLE) * 1000.0 / s.session_count AS paid_orders_per_1000_sessions "
    "FROM s LEFT JOIN p ON s.site_id IS NOT DISTINCT FROM p.site_id "
    "AND s.application_id IS NOT DISTINCT FROM p.application_id "
    "AND s.traffic_date IS NOT DISTINCT FROM p.traffic_date"
)
