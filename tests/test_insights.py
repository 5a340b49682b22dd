"""Forecast, anomaly flags, clusters and approximate summaries on made-up and stored data."""

import datetime as dt
import math
from collections import defaultdict

from sitepulse.plans import approx, orders
from sitepulse.schema import LANDED_SCHEMA
from sitepulse.sources import tables

START = dt.date(2024, 1, 1)


def _events(spark, rows):
    # Made-up lake rows: (event, site, day, count, uuid).
    data = [(e, None, None, None, None, s, "1", None, None, None, None, None, None, c, d, None, u, 1)
            for e, s, d, c, u in rows]
    return spark.createDataFrame(data, LANDED_SCHEMA)


def test_unique_visitors_within_five_percent(spark, data_dir):
    lake = tables.ui_lake(spark, f"{data_dir}/sf0.01")
    est = {(r.site_id, r.traffic_date): r.visitors for r in approx.daily_unique_visitors(lake).collect()}
    exact = defaultdict(set)
    from sitepulse.functions.ids import parse_int_id

    for r in lake.select(parse_int_id("site").alias("site_id"), "timestamp", "uuid").collect():
        exact[(r.site_id, r.timestamp)]
        if r.uuid is not None:
            exact[(r.site_id, r.timestamp)].add(r.uuid)
    assert set(est) == set(exact)
    for k, uuids in exact.items():
        assert abs(est[k] - len(uuids)) <= 0.05 * len(uuids)


def test_top_referers_rule(spark, data_dir):
    lake = tables.ui_lake(spark, f"{data_dir}/odd")
    counts = defaultdict(int)
    for r in lake.where("referer is not null").select("referer").collect():
        counts[r.referer] += 1
    n = sum(counts.values())
    got = {r.referer: r.est_rows for r in approx.top_referers(lake).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())


def _rank_ok(values, q, got):
    values = sorted(values)
    target = math.ceil(q * len(values))
    tol = max(1, 0.01 * len(values))
    ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
    return any(abs(r - target) <= tol for r in ranks)


def test_amount_quantiles_rank_rule(spark, data_dir):
    root = f"{data_dir}/odd"
    state = orders.latest_order_state(orders.committed_orders(spark, root))
    groups = defaultdict(list)
    from sitepulse.functions.dates import utc_date

    for r in state.where("amount is not null and createdAt is not null").select(
            utc_date("createdAt").alias("d"), orders.normalised_currency().alias("c"), "amount").collect():
        groups[(r.d, r.c)].append(float(r.amount))
    out = orders.amount_quantiles(state).collect()
    assert {(r.order_date, r.currency) for r in out} == set(groups)
    for r in out:
        vals = groups[(r.order_date, r.currency)]
        assert r.orders == len(vals)
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.9, r.p90) and _rank_ok(vals, 0.99, r.p99)
