"""Decoding of stream records: the Spark decoder against a plain-Python statement of the rules."""

import datetime as dt

import time

import pytest

from sitepulse.functions.decode import explode_events, with_decoded
from sitepulse.plans import ingest
from sitepulse.schema import EVENT_FIELDS
from sitepulse.sources import tables
from sitepulse.testing import compare_rows
from tests import plain_decoder as ref

POS = ["topic", "kafka_partition", "kafka_offset"]


def _positions(spark, root):
    rows = tables.ui_messages(spark, root).where("topic in ('ui-events', 'ui-events-mobile')").collect()
    seen = {}
    for r in rows:
        seen.setdefault((r.topic, r.kafka_partition, r.kafka_offset), r)
    return seen


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_decode_matches_plain_rules(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    positions = _positions(spark, root)
    expected_events, expected_bad = [], set()
    for pos, r in positions.items():
        events = ref.decode(r.value)
        if events is None:
            expected_bad.add(pos)
        else:
            expected_events += [pos + (i,) + e for i, e in enumerate(events)]
    got = [tuple(r) for r in ingest.decode_ui_messages_job(spark, root).collect()]
    assert compare_rows(got, expected_events) is None
    bad = ingest.quarantine_bad_messages_job(spark, root).collect()
    assert {(r.topic, r.kafka_partition, r.kafka_offset) for r in bad} == expected_bad
    assert len(bad) == len(expected_bad)
    assert all(r.reason for r in bad)
    raw = {pos: r.value for pos, r in positions.items()}
    assert all(r.value == raw[(r.topic, r.kafka_partition, r.kafka_offset)] for r in bad)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_every_position_is_decoded_or_quarantined(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    decoded = {tuple(r) for r in ingest.decode_ui_messages_job(spark, root).select(*POS).distinct().collect()}
    bad = {tuple(r) for r in ingest.quarantine_bad_messages_job(spark, root).select(*POS).collect()}
    assert not decoded & bad
    positions = _positions(spark, root)
    neither = set(positions) - decoded - bad
    assert all(positions[p].value.strip() == "[]" for p in neither)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_event_dates_match_plain_rules(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    expected = []
    for pos, r in _positions(spark, root).items():
        for i, text, day in ref.timestamp_texts(r.value) or []:
            expected.append(pos + (i, text, day))
    got = [tuple(r) for r in ingest.event_date_utc_job(spark, root).collect()]
    assert compare_rows(got, expected) is None


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_text_lines_match_plain_rules(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    expected = []
    for r in tables.ui_messages(spark, root).where("value is not null").collect():
        if not r.value.strip(" \t\n\r\x0b\x0c"):
            continue
        expected += ref.decode(r.value) or []
    events, _ = ingest.decode_lines(tables.ui_messages(spark, root).select("value"))
    got = [tuple(r) for r in events.collect()]
    assert compare_rows(got, expected) is None


# Records below are made up for the test.
CASES = [
    ('{"site": 20, "app": "3", "count": 2, "timestamp": "2024-01-05T23:30:00-08:00"}', True),
    ('  [{"event": "MainEntry"}, {"event": "SiteEntry", "count": 1}] \n', True),
    ('{"count": "2"}', False),
    ('{"count": 1.5}', False),
    ('{"count": 3000000000}', False),
    ('{"timestamp": "19727"}', False),
    ('{"timestamp": 19727}', False),
    ('{"timestamp": "2024-13-40T00:00:00Z"}', False),
    ('{"timestamp": "2024-03-31"}', True),
    ('{"uuid": "a"', False),
    ('[{"uuid": "a"}, 3]', False),
    ('"text"', False),
    ("", False),
    ("[]", True),
    ('{"Site": 7, "site": "8", "extra": [1, 2]}', True),
    ('{"site": true, "count": null}', True),
]


def test_made_up_records(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "id int, value string")
    decoded = with_decoded(df)
    reasons = {r.id: r.reason for r in decoded.select("id", "_decoded.reason").collect()}
    for i, (value, good) in enumerate(CASES):
        assert (reasons[i] is None) == good, (value, reasons[i])
        assert (ref.decode(value) is not None) == good
    events = {r.id: r for r in explode_events(decoded, keep=["id"]).collect()}
    assert events[0].site == "20" and events[0].app == "3" and events[0]["count"] == 2
    assert events[0].timestamp == dt.date(2024, 1, 6)
    assert events[14].site == "8"
    assert events[15].site == "true" and events[15]["count"] is None
    assert set(EVENT_FIELDS) <= set(events[0].asDict())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quarantine_reasons_count_bad_positions(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    expected = {}
    for (topic, _, _), r in _positions(spark, root).items():
        if ref.decode(r.value) is None:
            key = (topic, r.received_at.date())
            expected[key] = expected.get(key, 0) + 1
    got = {}
    for r in ingest.quarantine_reason_summary_job(spark, root).collect():
        got[(r.topic, r.received_day)] = got.get((r.topic, r.received_day), 0) + r.records
    assert got == expected


def test_kafka_frame_shaping(spark):
    from sitepulse.sources.kafka import kafka_frame_to_messages, record_values

    # A made-up frame shaped like the Kafka source output (binary key and value).
    raw = spark.createDataFrame(
        [(b"k1", b' {"event": "MainEntry"} ', "ui-events", 0, 5, dt.datetime(2024, 3, 31, 12)),
         (None, b'{"event": "SiteEntry"}', "other-topic", 0, 6, dt.datetime(2024, 3, 31, 12)),
         (b"k1", b' {"event": "MainEntry"} ', "ui-events", 0, 5, dt.datetime(2024, 3, 31, 12))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    msgs = kafka_frame_to_messages(raw)
    assert msgs.columns == ["topic", "kafka_partition", "kafka_offset", "received_at", "kafka_key", "value"]
    out = record_values(msgs, "ui-events").collect()
    assert len(out) == 1 and out[0].value == ' {"event": "MainEntry"} '
    assert "kafka_key" not in out[0].asDict()


def test_kafka_micro_batches_can_be_limited():
    from sitepulse.sources.kafka import kafka_options

    assert kafka_options("broker:9092", "a, b", max_offsets=500) == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "a,b", "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500"}
    assert "maxOffsetsPerTrigger" not in kafka_options("broker:9092")


def test_a_million_spaces_inside_a_text_decode_quickly(spark):
    text = '{"event": "MainEntry", "path": "a' + " " * 1_000_000 + 'b"}'
    started = time.monotonic()
    events, _ = ingest.decode_lines(spark.createDataFrame([(text,)], "value string"))
    assert len(events.first().path) == 1_000_002
    assert time.monotonic() - started < 20


@pytest.mark.parametrize("number", ["-0", "0", "-0.0", "1.50", "12345678901234567890123456789012345678901", "-12", "1e3"])
def test_numbers_in_text_fields_keep_their_literal_text(spark, number):
    # Made-up record.
    record = f'{{"event": "a -0 b", "site": {number}, "app": [{number}], "page": 7}}'
    row = explode_events(with_decoded(spark.createDataFrame([(record,)], "value string"))).first()
    assert (row.site, row.event, row.page) == (number, "a -0 b", 7)
