"""Lake organise, landing scans, compaction and the SQL-table upsert."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from sitepulse.schema import BATCH_SCHEMA, LANDED_SCHEMA, LAKE_SCHEMA, ORDER_SCHEMA
from sitepulse.sinks import compaction, lake
from sitepulse.sources import tables
from sitepulse.sources.lake import read_table_partitions
from sitepulse.sources.landing import committed_batch_dirs, committed_batches, read_committed_dirs
from sitepulse.testing import compare_rows

DAY = dt.date(2024, 3, 29)
AT = dt.datetime(2024, 3, 30, 9, 0)


def _rows(lake_df):
    return [tuple(r) for r in lake_df.select(*LAKE_SCHEMA.fieldNames()).collect()]


def test_organise_loads_each_committed_batch_once(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    landed, batches = tables.ui_landed(spark, root), tables.landing_batches(spark, root)
    lake_root, ledger = f"{scratch}/lake", f"{scratch}/ledger"
    lake.write_lake(tables.ui_lake(spark, root), lake_root)
    # A run stops after publishing its files and before recording its batches.
    run_id, ids = lake.plan_run(spark, committed_batches(batches, "ui"), ledger)
    lake.stage_run(landed, ids, lake_root, run_id, lake.ui_partition_columns())
    lake.publish_run(spark, lake_root, run_id)
    lake.organise_ui_events(spark, landed, batches, lake_root, ledger)
    lake.organise_ui_events(spark, landed, batches, lake_root, ledger)
    ready = landed.join(committed_batches(batches, "ui"), "batch_id", "left_semi").select(*landed.columns)
    expected = tables.ui_lake(spark, root).unionByName(ready).withColumns(lake.ui_partition_columns())
    assert compare_rows(_rows(lake.with_event_type_text(lake.read_lake(spark, lake_root))), _rows(expected)) is None
    ledger_ids = [r.batch_id for r in lake.read_ledger(spark, ledger).collect()]
    assert len(ledger_ids) == len(set(ledger_ids)) == ready.select("batch_id").distinct().count()


def test_orders_of_one_day_share_a_partition(spark, scratch):
    # Made-up orders.
    orders = spark.createDataFrame([
        ("o1", "1", "1", None, None, "USD", "paid", dt.datetime(2024, 3, 29, 1, 0), None, 5),
        ("o2", "1", "1", None, None, "USD", "paid", dt.datetime(2024, 3, 29, 23, 0), None, 5),
        ("o3", "1", "1", None, None, "USD", "paid", None, None, 6),
    ], ORDER_SCHEMA)
    batches = spark.createDataFrame([(5, "orders", AT, True), (6, "orders", AT, False)], BATCH_SCHEMA)
    lake.organise_orders(spark, orders, batches, f"{scratch}/orders", f"{scratch}/ledger")
    dirs = [d for d in os.listdir(f"{scratch}/orders") if d.startswith("orderDate=")]
    assert dirs == ["orderDate=2024-03-29"]
    assert lake.read_order_lake(spark, f"{scratch}/orders").count() == 2


def test_only_marked_landing_folders_are_read(spark, scratch):
    # Made-up landing batches.
    df = spark.createDataFrame([("MainEntry",)], "event string")
    df.write.parquet(f"{scratch}/landing/batch_id=1")
    df.write.parquet(f"{scratch}/landing/batch_id=2")
    os.remove(f"{scratch}/landing/batch_id=2/_SUCCESS")
    assert [d.rsplit("/", 1)[-1] for d in committed_batch_dirs(spark, f"{scratch}/landing")] == ["batch_id=1"]
    assert committed_batch_dirs(spark, f"{scratch}/missing") == []
    empty = read_committed_dirs(spark, f"{scratch}/missing", LANDED_SCHEMA)
    assert empty.count() == 0 and empty.schema == LANDED_SCHEMA


def test_compaction_keeps_rows_and_bounds_files(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    lake_root = f"{scratch}/lake"
    rows = tables.ui_lake(spark, root).where(F.col("timestamp").isNull() | (F.col("timestamp") >= DAY - dt.timedelta(2)))
    for _ in range(3):
        lake.write_lake(rows, lake_root, mode="append")
    table = f"lake_{uuid.uuid4().hex[:8]}"
    compaction.register_lake_table(spark, table, lake_root)
    assert max(r.files for r in compaction.partition_file_counts(spark, table).collect()) == 3
    before = spark.table(table).collect()
    compaction.compact_table(spark, table, lake_root, target_file_mb=1)
    after = spark.table(table).collect()
    assert compare_rows([tuple(r) for r in before], [tuple(r) for r in after]) is None
    counts = compaction.partition_file_counts(spark, table).collect()
    assert max(r.files for r in counts) == 1


def test_rows_organised_after_a_compaction_stay_in_the_table(spark, scratch):
    # Made-up events; one event name needs escaping in a folder name, one day is missing.
    def events(batch):
        rows = [(name, "1", "1", day, f"{batch}-{name}-{day}", batch) for name in ("MainEntry", "it's a/b=c", None) for day in (DAY, None)]
        landed = spark.createDataFrame(rows, "event string, site string, app string, timestamp date, uuid string, batch_id long")
        return landed.select(*[F.col(f.name) if f.name in landed.columns else F.lit(None).cast(f.dataType).alias(f.name)
                               for f in LANDED_SCHEMA])

    lake_root, ledger, table = f"{scratch}/lake", f"{scratch}/ledger", f"lake_{uuid.uuid4().hex[:8]}"
    lake.write_lake(events(1), lake_root)
    lake.write_lake(events(2), lake_root, mode="append")
    compaction.register_lake_table(spark, table, lake_root)
    for batch in (3, 4):
        assert compaction.compact_table(spark, table, lake_root)
        registry = spark.createDataFrame([(batch, "ui", AT, True)], BATCH_SCHEMA)
        new = events(batch).union(events(batch).where("event = 'MainEntry'").withColumn("event", F.lit(f"New{batch}")))
        lake.organise_ui_events(spark, new, registry, lake_root, ledger, table)
        assert spark.table(table).where(f"batch_id = {batch}").count() == 8
    compaction.compact_table(spark, table, lake_root)
    assert spark.table(table).count() == 6 * 4 + 2 * 2
    assert max(r.files for r in compaction.partition_file_counts(spark, table).collect()) == 1
    assert read_table_partitions(spark, table, [("MainEntry", DAY), ("None", DAY)]).count() == 4


def test_committed_scan_excludes_other_streams_and_unknown_batches(spark):
    # Made-up landed rows and batch registry.
    landed = spark.createDataFrame(
        [("MainEntry",) + (None,) * 16 + (b,) for b in (1, 2, 3, 4)], LANDED_SCHEMA)
    batches = spark.createDataFrame(
        [(1, "ui", AT, True), (2, "ui", AT, False), (3, "orders", AT, True)], BATCH_SCHEMA)
    from sitepulse.sources.landing import committed_batch_scan

    got = [r.batch_id for r in committed_batch_scan(landed, batches, "ui").collect()]
    assert got == [1]
    none = committed_batch_scan(landed, batches.where(F.lit(False)), "ui")
    assert none.count() == 0 and none.schema == LANDED_SCHEMA


def test_null_safe_full_outer_join(spark):
    from sitepulse.operators.align import full_outer_join_keys

    # Made-up keyed rows.
    left = spark.createDataFrame([(None, 1, 10), (2, 2, 20)], "a int, b int, x int")
    right = spark.createDataFrame([(None, 1, 100), (3, 3, 300)], "a int, b int, y int")
    got = sorted((tuple(r) for r in full_outer_join_keys(left, right, ["a", "b"]).collect()), key=str)
    assert got == sorted([(None, 1, 10, 100), (2, 2, 20, None), (3, 3, None, 300)], key=str)


def test_order_state_table_is_incremental_and_rerun_safe(spark, data_dir, scratch):
    from sitepulse.plans import orders

    root = f"{data_dir}/odd"
    rows = orders.committed_orders(spark, root)
    ids = sorted(r.batch_id for r in rows.select("batch_id").distinct().collect())
    first = rows.where(F.col("batch_id") <= ids[len(ids) // 2])
    path = f"{scratch}/state"
    orders.update_order_state(spark, first, path, buckets=8)
    orders.update_order_state(spark, rows, path, buckets=8)
    orders.update_order_state(spark, rows, path, buckets=5)
    got = [tuple(r) for r in orders.read_order_state(spark, path).collect()]
    expected = [tuple(r) for r in orders.latest_order_state(rows).collect()]
    assert compare_rows(got, expected) is None


def test_compaction_skips_compact_partitions(spark, data_dir, scratch):
    lake_root = f"{scratch}/lake"
    lake.write_lake(tables.ui_lake(spark, f"{data_dir}/sf0.001"), lake_root)
    table = f"lake_{uuid.uuid4().hex[:8]}"
    compaction.register_lake_table(spark, table, lake_root)
    assert max(r.files for r in compaction.partition_file_counts(spark, table).collect()) == 1
    assert compaction.compact_table(spark, table, lake_root, target_file_mb=1) == ""


def test_compaction_deals_partitions_out_whatever_the_session_setting(spark, scratch):
    schema = "event string, timestamp date, uuid string, batch_id long"
    rows = spark.createDataFrame([("MainEntry", DAY - dt.timedelta(i), str(i), 1) for i in range(20)], schema)
    full = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in LAKE_SCHEMA.fields if f.name not in ("eventType", "eventDate")])
    for _ in range(2):
        lake.write_lake(full, f"{scratch}/lake", mode="append")
    table = f"lake_{uuid.uuid4().hex[:8]}"
    compaction.register_lake_table(spark, table, f"{scratch}/lake")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        out = compaction.compact_table(spark, table, f"{scratch}/lake")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    files = [path.rsplit("/", 1)[-1] for path in spark.read.parquet(out).inputFiles()]
    assert len(files) == 20 and len({name.split("-")[1] for name in files}) > 1
    assert spark.table(table).count() == 40
