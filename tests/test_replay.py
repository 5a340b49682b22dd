"""Replay of quarantined records: what is recovered, and stops on the way."""

import datetime as dt

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from sitepulse.schema import MESSAGE_SCHEMA
from sitepulse.sources.landing import committed_batch_dirs
from sitepulse.streaming.ingest import land_micro_batch
from sitepulse.streaming.replay import read_quarantine, replay_quarantine

# Made-up records; the flag tells whether a replay recovers them.
RECORDS = [('{"count": "2"}', True), ('{"page": "-7", "count": 1}', True), ('[{"adId": "1"}, {"adId": 2}]', True),
           ('{"count": ""}', False), ('{"count": " 2"}', False), ('{"count": "2.0"}', False), ('{"count": 1.5}', False),
           ('{"count": "3000000000"}', False), ('{"count": "2\\n"}', False), ('{"count": "+2"}', False),
           ('{"count": "٢"}', False), ('[{"adId": "1"}, {"adId": "x"}]', False), (None, False), ("[]", None), ('{"count": 2}', None)]


@pytest.fixture
def roots(spark, scratch):
    at = dt.datetime(2024, 1, 1)
    rows = [("ui-events", 0, i, at, None, value) for i, (value, _) in enumerate(RECORDS)]
    land_micro_batch(spark.createDataFrame(rows, MESSAGE_SCHEMA), 1, f"{scratch}/landing", f"{scratch}/quarantine")
    return f"{scratch}/quarantine", f"{scratch}/landing"


def check(spark, roots):
    landed = spark.read.parquet(*committed_batch_dirs(spark, roots[1])).collect()
    good = [i for i, (_, recovered) in enumerate(RECORDS) if recovered]
    assert sorted(r.kafka_offset for r in landed) == sorted([*good, 2, len(RECORDS) - 1])
    assert {r.kafka_offset: r.page for r in landed}[1] == -7
    left = read_quarantine(spark, *roots).collect()
    assert sorted(r.kafka_offset for r in left) == [i for i, (_, recovered) in enumerate(RECORDS) if recovered is False]
    assert all(r.value == RECORDS[r.kafka_offset][0] for r in left)


def test_a_second_replay_lands_nothing(spark, roots):
    assert replay_quarantine(spark, *roots) is not None
    check(spark, roots)
    assert replay_quarantine(spark, *roots) is None
    check(spark, roots)


@pytest.mark.parametrize("written", [0, 1, 2])
def test_a_stop_after_any_write(spark, roots, monkeypatch, written):
    write, done = DataFrameWriter.parquet, []

    def stop(self, path, *args, **options):
        if len(done) == written:
            raise RuntimeError("stopped")
        write(self, path, *args, **options)
        done.append(path)
        if written == 2 == len(done):
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(RuntimeError):
            replay_quarantine(spark, *roots)
    replay_quarantine(spark, *roots)
    check(spark, roots)
