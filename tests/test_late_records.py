"""Records that arrive out of order, twice, or through a second checkpoint; and stops inside the ledger write."""

import datetime as dt
import os

from pyspark.sql import functions as F

from sitepulse.functions.dates import iso_text_to_utc_date
from sitepulse.functions.decode import bad_records, explode_events, with_decoded
from sitepulse.sinks.lake import LEDGER_SCHEMA, plan_run, recover, stage_run
from sitepulse.sources.lake import read_partitions
from sitepulse.streaming.ingest import run_ingest_to_end

MESSAGE = "topic string, kafka_partition int, kafka_offset long, received_at timestamp, kafka_key string, value string"


def _message(offset, day):
    at = dt.datetime(2024, 1, day, 12)
    return "ui-events", 0, offset, at, None, f'{{"event": "MainEntry", "site": "{offset}", "timestamp": "2024-01-01"}}'


def _ingest(spark, scratch, files, checkpoint):
    source = f"{scratch}/source-{checkpoint}"
    for rows in files:
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", "1").parquet(source)
    run_ingest_to_end(spark, stream, f"{scratch}/landing", f"{scratch}/quarantine", f"{scratch}/{checkpoint}")


def test_records_read_days_late_and_from_a_second_checkpoint_all_land_once(spark, scratch):
    _ingest(spark, scratch, [[_message(3, 20)], [_message(2, 10), _message(3, 20)], [_message(1, 1)]], "first")
    _ingest(spark, scratch, [[_message(5, 21)], [_message(4, 2), _message(1, 1)]], "second")
    landed = spark.read.parquet(f"{scratch}/landing")
    assert sorted(r.site for r in landed.select("site").collect()) == ["1", "2", "3", "4", "5"]


def test_text_after_a_complete_value_makes_a_record_bad(spark):
    good = ['{"site": "1"}', ' [{"site": "1"}, {"site": "2"}] ']
    bad = ['{"site": "1"} garbage', '{"site": "1"}{"site": "2"}', '{"site": "1"},{"site": "2"}', '{"site": "1"}, 5]']
    decoded = with_decoded(spark.createDataFrame([(x,) for x in good + bad], "value string"))
    assert explode_events(decoded).count() == 3
    assert {r.value for r in bad_records(decoded, keep=["value"]).collect()} == set(bad)


def test_decimal_numbers_keep_their_text(spark):
    texts = ['{"site": 12.0, "app": "1.0, 2.50", "code": 1.50, "page": 3}', '[{"site": 1}, {"site": -1e3, "code": "a\\"5.0"}]']
    decoded = explode_events(with_decoded(spark.createDataFrame([(x,) for x in texts], "value string")))
    got = sorted((r.site, r.app, r.code, r.page) for r in decoded.collect() if r.site != "1")
    assert got == [("-1e3", None, 'a"5.0', None), ("12.0", "1.0, 2.50", "1.50", 3)]


def test_a_long_text_beside_a_decimal_number_decodes(spark):
    text = '{"site": 1.0, "path": "' + 'a\\"1' * 200_000 + '"}'
    event = explode_events(with_decoded(spark.createDataFrame([(text,)], "value string"))).first()
    assert event.site == "1.0" and len(event.path) == 600_000


def test_a_date_with_a_final_line_break_is_no_date(spark):
    texts = spark.createDataFrame([("2024-03-29\n",), ("2024-03-29T10:00:00Z\n",)], "t string")
    assert [r[0] for r in texts.select(iso_text_to_utc_date("t")).collect()] == [None, None]


def test_a_stop_inside_the_ledger_write_does_not_load_a_batch_twice(spark, scratch):
    lake, ledger = f"{scratch}/lake", f"{scratch}/ledger"
    rows = spark.createDataFrame([(1, "a")], "batch_id long, kind string")
    run_id, ids = plan_run(spark, rows.select("batch_id"), ledger)
    stage_run(rows, ids, lake, run_id, {"part": F.col("kind")})
    os.makedirs(f"{ledger}/committed/run={run_id}")
    assert recover(spark, lake, ledger) == [run_id]
    assert spark.read.schema(LEDGER_SCHEMA).parquet(f"{ledger}/committed").count() == 1
    assert plan_run(spark, rows.select("batch_id"), ledger) is None


def test_partitions_with_escaped_names_are_found(spark, scratch):
    from sitepulse.schema import LANDED_SCHEMA
    from sitepulse.sinks.lake import write_lake

    day = dt.date(2024, 1, 1)
    row = tuple({"event": "Ad:Click", "timestamp": day, "batch_id": 1}.get(f.name) for f in LANDED_SCHEMA.fields)
    write_lake(spark.createDataFrame([row], LANDED_SCHEMA), f"{scratch}/lake")
    assert read_partitions(spark, f"{scratch}/lake", [("Ad:Click", day), ("Other", day)]).count() == 1
