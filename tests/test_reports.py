"""Daily traffic report: golden cases, rerun stability and edge cases, on made-up events."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from sitepulse.functions.decode import explode_events, with_decoded
from sitepulse.plans.traffic import daily_traffic, recent_traffic
from sitepulse.schema import LANDED_SCHEMA, REPORT_COLUMNS
from sitepulse.sinks.lake import read_lake, write_lake
from sitepulse.sources.lake import read_partitions

TODAY = dt.date(2024, 1, 30)
YESTERDAY = dt.date(2024, 1, 29)


def _message(uid, event, site, day, count, **extra):
    # Made-up event records in the shape the stream sends.
    body = {"uuid": uid, "event": event, "site": site, "app": 3, "namespace": "default", "count": count,
            "code": 123, "timestamp": f"{day.isoformat()}T12:00:00Z", **extra}
    return json.dumps(body)


def _golden_messages():
    msgs = []
    for i in range(5):
        msgs.append(_message(f"g1-t{i}", "MainEntry", 20, TODAY, 1))
    for i in range(6):
        msgs.append(_message(f"g1-y{i}", "MainEntry", 20, YESTERDAY, 1))
    plan = {TODAY: {"MainEntry": 1, "SiteEntry": 1, "ValidateClickToGive": 2, "Registration": 1,
                    "RegistrationConfirmed": 2},
            YESTERDAY: {"MainEntry": 2, "SiteEntry": 1, "ValidateClickToGive": 1, "Registration": 1,
                        "RegistrationConfirmed": 1}}
    for day, counts in plan.items():
        for event, n in counts.items():
            for i in range(n):
                msgs.append(_message(f"g2-{day}-{event}-{i}", event, 21, day, 2))
    return msgs


def _events_from_messages(spark, msgs, batch_id=1):
    df = spark.createDataFrame([(m,) for m in msgs], "value string")
    events = explode_events(with_decoded(df))
    return events.withColumn("batch_id", F.lit(batch_id).cast("long")).select(*LANDED_SCHEMA.fieldNames())


EXPECTED = {
    (3, 20, TODAY): (5, None, None, None, None),
    (3, 20, YESTERDAY): (6, None, None, None, None),
    (3, 21, TODAY): (2, 2, 4, 2, 4),
    (3, 21, YESTERDAY): (4, 2, 2, 2, 2),
}


def _as_map(rows):
    return {(r.application_id, r.site_id, r.traffic_date): tuple(r[m] for m in REPORT_COLUMNS[4:]) for r in rows}


def test_missing_partitions_give_typed_empty_result(spark, scratch):
    empty = read_partitions(spark, f"{scratch}/no-lake", [("MainEntry", TODAY)])
    assert empty.count() == 0
    assert empty.schema == LANDED_SCHEMA
    assert read_lake(spark, f"{scratch}/no-lake").count() == 0
    assert recent_traffic(empty, TODAY).count() == 0


def _lake_df(spark, rows):
    # Made-up lake rows: (event, site, app, count, day, uuid, host).
    data = [(e, "default", h, "/", "GET", s, a, "1", None, None, None, None, None, c, d, "web", u, 1)
            for e, s, a, c, d, u, h in rows]
    return spark.createDataFrame(data, LANDED_SCHEMA)


def test_dedup_and_id_rules(spark):
    rows = [
        ("SiteEntry", "20", "3", 1, TODAY, "u1", "h"), ("SiteEntry", "20", "3", 1, TODAY, "u1", "h"),
        ("MainEntry", "20", "3", 1, TODAY, "u2", "h"), ("MainEntry", "20", "3", 1, TODAY, "u2", "h"),
        ("Registration", "20", "3", 1, TODAY, "u3", "a"), ("Registration", "020", "3", 1, TODAY, "u3", "b"),
        ("Registration", "22", "3", 5, TODAY, "u4", "h"),
        ("MainEntry", None, "3", 1, TODAY, "u5", "h"), ("SiteEntry", "abc", "3", 1, TODAY, "u6", "h"),
        ("mainentry", "20", "3", 9, TODAY, "u7", "h"), ("MainEntry", " 20", "03", None, TODAY, "u8", "h"),
    ]
    got = _as_map(daily_traffic(_lake_df(spark, rows)).collect())
    assert got[(3, 20, TODAY)] == (2, 1, None, 2, None)
    assert got[(3, 22, TODAY)] == (None, None, None, 5, None)
    assert got[(3, None, TODAY)] == (1, 1, None, None, None)
    assert len(got) == 3
