"""Id reading and event-day rules against plain-Python statements, on generated inputs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from sitepulse.functions.dates import floor_instant, iso_text_to_utc_date, month_start, utc_date, week_start
from sitepulse.functions.ids import parse_int_id
from tests import plain_decoder as ref

_WS = " \t\n\r\x0b\x0c"


def _int_id(text):
    if text is None:
        return None
    t = text.strip(_WS)
    body = t[1:] if t[:1] in "+-" else t
    if not body or not all(c in "0123456789" for c in body):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def _random_ids(n, seed=11):
    rng = random.Random(seed)
    pieces = ["0", "7", "20", "007", "2147483647", "2147483648", "-2147483648", "-2147483649", "+5", "-",
              "+", " ", "\t", "\n", "12.0", "1e3", "abc", "２１", " ", "", "3 4", "0x1f"]
    out = [None]
    for _ in range(n):
        out.append("".join(rng.choice(pieces) for _ in range(rng.randint(0, 3))))
    return out


def test_parse_int_id_matches_rule(spark):
    values = _random_ids(3000)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.id for r in df.select("i", parse_int_id("v").alias("id")).collect()}
    for i, v in enumerate(values):
        assert got[i] == _int_id(v), repr(v)


def _random_times(n, seed=5):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        y, mo, d = rng.choice([2023, 2024, 1970, 9999]), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 25), rng.randint(0, 60), rng.randint(0, 60)
        date = f"{y:04d}-{mo:02d}-{d:02d}"
        frac = rng.choice(["", ".1", ".123", ".123456789"])
        off = rng.choice(["Z", "+04:00", "-08:00", "+14:00", "-12:30", "", "+0400", "z"])
        shape = rng.choice(["date", "instant", "instant", "junk"])
        if shape == "date":
            out.append(date)
        elif shape == "instant":
            out.append(f"{date}T{h:02d}:{mi:02d}:{s:02d}{frac}{off}")
        else:
            out.append(rng.choice(["19727", "", " 2024-01-05", "2024-01-05 ", "2024-1-5", "2024-01-05T10:00Z"]))
    return out


def test_event_day_matches_rule(spark):
    values = _random_times(3000)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.d for r in df.select("i", iso_text_to_utc_date("v").alias("d")).collect()}
    for i, v in enumerate(values):
        assert got[i] == ref.event_day(v), v


def test_calendar_helpers(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(0, 400, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for r in df.select("d", week_start("d").alias("w"), month_start("d").alias("m")).collect():
        assert r.w == r.d - dt.timedelta(days=r.d.weekday())
        assert r.m == r.d.replace(day=1)


def test_utc_helpers_ignore_session_time_zone(spark):
    instant = dt.datetime(2024, 1, 5, 23, 30, tzinfo=dt.timezone(dt.timedelta(hours=-8)))
    df = spark.createDataFrame([(instant,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = df.select(utc_date("t").alias("d"), F.unix_micros(floor_instant("t", 300)).alias("f")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.d == dt.date(2024, 1, 6)
    assert r.f % 300_000_000 == 0
