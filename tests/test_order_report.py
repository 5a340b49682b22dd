"""The daily order report kept current over runs against one summary of all orders."""

import pytest
from pyspark.sql import functions as F

from sitepulse import cli
from sitepulse.plans import order_report
from sitepulse.plans.orders import latest_order_state, order_summary
from sitepulse.schema import ORDER_SCHEMA
from sitepulse.sinks.lake import read_order_lake
from sitepulse.sources import tables
from sitepulse.testing import compare_rows


def land(orders, folder, ids, marked=True):
    """Landing folders of the given batches, with their markers unless told otherwise."""
    for i in ids:
        orders.where(F.col("batch_id") == i).drop("batch_id").coalesce(1).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", str(marked).lower()).mode("overwrite").parquet(
            f"{folder}/batch_id={i}")


@pytest.fixture(scope="module")
def orders(spark, data_dir):
    """Orders of the odd tables dealt anew to twelve batches, with made-up later states: the first batch's are refunded last."""
    rows = tables.order_landed(spark, f"{data_dir}/odd")
    rows = rows.withColumn("batch_id", F.pmod(F.xxhash64(*rows.columns), F.lit(12)))
    refunds = rows.where("batch_id = 0").withColumns({"status": F.lit("refunded"), "batch_id": F.lit(12).cast("long")})
    return spark.createDataFrame(rows.unionByName(refunds).collect(), ORDER_SCHEMA), list(range(13))


def same(spark, report, orders, ids):
    want = order_summary(latest_order_state(orders.where(F.col("batch_id").isin(ids))))
    got = order_report.read_order_report(spark, report)
    assert got.columns == want.columns
    assert compare_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


@pytest.mark.parametrize("order", ["forwards", "backwards"])
def test_any_arrival_order_gives_the_same_report(spark, scratch, orders, order):
    rows, ids = orders
    arriving = ids if order == "forwards" else ids[::-1]
    for at in range(0, len(ids), 5):
        land(rows, f"{scratch}/landing", arriving[at:at + 5])
        assert order_report.refresh_order_report(spark, f"{scratch}/landing", f"{scratch}/report") == len(arriving[at:at + 5])
        same(spark, f"{scratch}/report", rows, arriving[:at + 5])
    assert order_report.refresh_order_report(spark, f"{scratch}/landing", f"{scratch}/report") == 0
    same(spark, f"{scratch}/report", rows, ids)


@pytest.mark.parametrize("table", ["report", "orders"])
@pytest.mark.parametrize("after", [False, True])
def test_a_stop_before_or_after_any_part(spark, scratch, orders, monkeypatch, table, after):
    rows, ids = orders
    landing, report, write = f"{scratch}/landing", f"{scratch}/report", order_report.write_changes
    land(rows, landing, ids[:4])
    order_report.refresh_order_report(spark, landing, report)
    land(rows, landing, ids[4:9])

    def stop(changes, step, root, merge):
        if after or not root.endswith(table):
            write(changes, step, root, merge, fold_every=2)
        if root.endswith(table):
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(order_report, "write_changes", stop)
        with pytest.raises(RuntimeError):
            order_report.refresh_order_report(spark, landing, report)
    land(rows, landing, ids[9:])
    order_report.refresh_order_report(spark, landing, report)
    same(spark, report, rows, ids)


def test_command_line_loads_marked_order_folders(spark, scratch, orders):
    rows, ids = orders
    landing = f"{scratch}/landing"
    land(rows, landing, ids[:3])
    land(rows, landing, ids[3:4], marked=False)
    load = ["organise", "--stream", "orders", "--landing-dir", landing, "--lake", f"{scratch}/lake", "--ledger", f"{scratch}/ledger"]
    for _ in range(2):
        cli.run(spark, cli._parser().parse_args(load))
        cli.run(spark, cli._parser().parse_args(["summarise-orders", "--landing-dir", landing, "--report", f"{scratch}/report"]))
    same(spark, f"{scratch}/report", rows, ids[:3])
    columns = ORDER_SCHEMA.fieldNames()
    want = rows.where(F.col("batch_id").isin(ids[:3])).select(*columns).collect()
    got = read_order_lake(spark, f"{scratch}/lake").select(*columns).collect()
    assert compare_rows([tuple(r) for r in got], [tuple(r) for r in want]) is None
