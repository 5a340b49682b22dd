"""Streaming ingest and live views against batch computations of the same rules."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from sitepulse.plans import ingest as batch_ingest
from sitepulse.schema import EVENT_FIELDS, MESSAGE_SCHEMA, POSITION_COLUMNS
from sitepulse.sources import tables
from sitepulse.sources.kafka import message_file_stream, record_values
from sitepulse.sources.landing import committed_batch_dirs
from sitepulse.streaming import ingest, live
from sitepulse.testing import compare_rows

COLS = [*POSITION_COLUMNS, "element_index", *EVENT_FIELDS]


def _write_source(spark, root, folder, parts, only):
    msgs = tables.ui_messages(spark, root)
    lo, hi = msgs.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).collect()[0]
    chunk = F.floor((F.unix_micros("received_at") - F.lit(lo)) * F.lit(parts) / F.lit(hi - lo + 1))
    for i in only:
        msgs.where(chunk == i).coalesce(1).write.mode("append").parquet(folder)


def _landed(spark, landing):
    return [tuple(r) for r in spark.read.parquet(*committed_batch_dirs(spark, landing)).select(*COLS).collect()]


def test_ingest_equals_batch_decode_across_stops(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    src, landing, quarantine, ck = (f"{scratch}/{n}" for n in ("src", "landing", "quarantine", "ck"))
    _write_source(spark, root, src, 4, range(0, 2))
    ingest.run_ingest_to_end(spark, message_file_stream(spark, src, 1), landing, quarantine, ck)
    _write_source(spark, root, src, 4, range(2, 4))

    def stop_after_write(df, batch_id):
        ingest.land_micro_batch(df, batch_id, landing, quarantine)
        raise RuntimeError("stop after the files exist")

    try:
        ingest.run_ingest_to_end(spark, message_file_stream(spark, src, 1), landing, quarantine, ck,
                                 batch_writer=stop_after_write)
    except Exception:
        pass
    ingest.run_ingest_to_end(spark, message_file_stream(spark, src, 1), landing, quarantine, ck)
    expected = [tuple(r) for r in batch_ingest.decode_ui_messages_job(spark, root).collect()]
    assert compare_rows(_landed(spark, landing), expected) is None
    bad = spark.read.parquet(*committed_batch_dirs(spark, quarantine)).select(*POSITION_COLUMNS).collect()
    expected_bad = batch_ingest.quarantine_bad_messages_job(spark, root).select(*POSITION_COLUMNS).collect()
    assert sorted(map(tuple, bad)) == sorted(map(tuple, expected_bad))


def _run_view(spark, root, scratch, view):
    """The view over the newest third of the records first, then the older ones, with a fold on the way."""
    src, table, ck = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ck"
    for part in (2, 0, 1):
        _write_source(spark, root, src, 3, [part])
        live.run_view_to_end(message_file_stream(spark, src, 1), view, table, ck, fold_every=2)
    return live.read_view(spark, view, table).collect()


def _decoded_events(spark, root):
    recs = record_values(tables.ui_messages(spark, root))
    from sitepulse.functions.decode import explode_events, with_decoded

    return explode_events(with_decoded(recs), keep=[*POSITION_COLUMNS, "received_at"]).collect()


def _int_id(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\x0b\x0c")
    body = t[1:] if t[:1] in "+-" else t
    if not body or not all(c in "0123456789" for c in body):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def test_live_daily_traffic_equals_batch(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    got = _run_view(spark, root, scratch, live.live_traffic())
    metric = {"MainEntry": 0, "SiteEntry": 1, "ValidateClickToGive": 2, "Registration": 3,
              "RegistrationConfirmed": 4}
    seen, sums = set(), defaultdict(lambda: [None] * 5)
    for e in _decoded_events(spark, root):
        if e.event not in metric or e.timestamp is None:
            continue
        if e.timestamp < e.received_at.date() - dt.timedelta(days=2):
            continue
        if e.event != "MainEntry":
            row = tuple(e[f] for f in EVENT_FIELDS)
            if row in seen:
                continue
            seen.add(row)
        key = (_int_id(e.app), _int_id(e.site), e.timestamp)
        slot = sums[key]
        if e["count"] is not None:
            i = metric[e.event]
            slot[i] = (slot[i] or 0) + e["count"]
    expected = [(k[0], k[1], 1, k[2], *v) for k, v in sums.items()]
    assert compare_rows([tuple(r) for r in got], expected) is None


def test_message_rate_equals_batch(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    got = _run_view(spark, root, scratch, live.message_rate())
    recs = record_values(tables.ui_messages(spark, root)).collect()
    bad = {tuple(r) for r in batch_ingest.quarantine_bad_messages_job(spark, root)
           .select(*POSITION_COLUMNS).collect()}
    events = defaultdict(int)
    for e in _decoded_events(spark, root):
        events[(e.topic, e.kafka_partition, e.kafka_offset)] += 1
    agg = defaultdict(lambda: [0, 0, 0])
    for r in recs:
        pos = (r.topic, r.kafka_partition, r.kafka_offset)
        t = r.received_at
        w = t.replace(minute=t.minute - t.minute % 5, second=0, microsecond=0)
        a = agg[(r.topic, w)]
        a[0] += 1
        a[1] += pos in bad
        a[2] += events.get(pos, 0)
    expected = [(k[0], k[1], *v) for k, v in agg.items()]
    assert compare_rows([tuple(r) for r in got], expected) is None


def test_first_seen_equals_batch(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    got = _run_view(spark, root, scratch, live.first_seen())
    best, n = {}, defaultdict(int)
    for e in _decoded_events(spark, root):
        if e.uuid is None:
            continue
        cand = (e.received_at, e.topic, e.kafka_partition, e.kafka_offset, e.element_index, e.event)
        n[e.uuid] += 1
        if e.uuid not in best or cand < best[e.uuid]:
            best[e.uuid] = cand
    expected = [(u, *best[u], n[u]) for u in best]
    assert compare_rows([tuple(r) for r in got], expected) is None


def test_activity_sessions_equal_batch(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    got = _run_view(spark, root, scratch, live.activity_sessions())
    times = defaultdict(list)
    for e in _decoded_events(spark, root):
        site = _int_id(e.site)
        if site is not None:
            times[site].append(e.received_at)
    expected = []
    gap = dt.timedelta(minutes=30)
    for site, ts in times.items():
        ts.sort()
        start = end = ts[0]
        n = 1
        for t in ts[1:]:
            if t - end <= gap:
                end, n = t, n + 1
            else:
                expected.append((site, start, end, n))
                start = end = t
                n = 1
        expected.append((site, start, end, n))
    assert compare_rows([tuple(r) for r in got], expected) is None


def test_line_ingest_lands_events_and_quarantines_bad_lines(spark, scratch):
    from tests import plain_decoder as ref

    # Made-up text lines, one record per line, with a blank and a broken line.
    lines = ['{"event": "MainEntry", "site": 7, "count": 2, "timestamp": "2024-03-30"}', "",
             '[{"event": "SiteEntry"}, {"event": "SiteEntry", "uuid": "x"}]', '{"event": "Main',
             '{"count": "2"}']
    import os

    os.makedirs(f"{scratch}/lines")
    with open(f"{scratch}/lines/part-1.txt", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    q = ingest.start_line_ingest(ingest.line_stream(spark, f"{scratch}/lines"), f"{scratch}/landing",
                                 f"{scratch}/quarantine", f"{scratch}/ck", available_now=True)
    q.awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(*committed_batch_dirs(spark, f"{scratch}/landing"))
           .select(*EVENT_FIELDS).collect()]
    expected = [e for line in lines if line.strip() for e in (ref.decode(line) or [])]
    assert compare_rows(got, expected) is None
    bad = spark.read.parquet(*committed_batch_dirs(spark, f"{scratch}/quarantine")).collect()
    assert sorted(r.value for r in bad) == sorted(['{"event": "Main', '{"count": "2"}'])
    assert all(r.source_file.endswith("/part-1.txt") for r in bad)


def test_two_line_ingests_share_a_landing_root(spark, scratch):
    for name in ("a", "b"):
        # Made-up lines: one event and one broken line for each ingest.
        spark.createDataFrame([(f'{{"uuid": "{name}"}}',), (f'{{"broken {name}',)], "value string").coalesce(1).write.text(
            f"{scratch}/{name}")
        ingest.start_line_ingest(ingest.line_stream(spark, f"{scratch}/{name}"), f"{scratch}/landing",
                                 f"{scratch}/quarantine", f"{scratch}/checkpoint-{name}", available_now=True).awaitTermination()
    landed = spark.read.parquet(*committed_batch_dirs(spark, f"{scratch}/landing")).collect()
    bad = spark.read.parquet(*committed_batch_dirs(spark, f"{scratch}/quarantine")).collect()
    assert sorted(r.uuid for r in landed) == ["a", "b"]
    assert sorted(r.value for r in bad) == ['{"broken a', '{"broken b']


def test_a_micro_batch_opens_only_batches_of_its_own_offsets(spark, scratch):
    roots = [f"{scratch}/landing", f"{scratch}/quarantine"]
    position = "topic string, kafka_partition int, kafka_offset long"
    held = {1: [("a", 0, 5), ("a", 1, 900)], 2: [("a", 0, 20), ("a", 0, 30)], 3: [("b/c", 0, 5)], 4: [("a", 0, 5_000_000)]}
    for batch_id, rows in held.items():
        frame = spark.createDataFrame(rows, position)
        if batch_id > 2:  # the first two were stored before there was an index
            ingest.new_positions(frame, batch_id, roots)
        frame.coalesce(1).write.parquet(f"{roots[batch_id % 2]}/batch_id={batch_id}")

    def opened(rows):
        fresh = ingest.new_positions(spark.createDataFrame(rows, position), 9, roots)
        return {int(f.split("batch_id=")[1].split("/")[0]) for f in fresh.inputFiles()}, sorted(map(tuple, fresh.collect()))

    assert opened([("a", 0, 25), ("a", 0, 30)]) == ({2}, [("a", 0, 25)])
    assert opened([("a", 1, 5)]) == (set(), [("a", 1, 5)])
    assert opened([("b/c", 0, 5), ("b/c", 0, 5), ("b/c", 0, 6)]) == ({3}, [("b/c", 0, 6)])
    assert opened([("a", 0, 1), ("a", 0, 6_000_000)])[0] == {1, 2, 4}


def _feed(spark, scratch, view, batches):
    """The view after made-up records, one micro-batch per list of (offset, arrival time, text)."""
    src = f"{scratch}/src"
    for i, batch in enumerate(batches):
        rows = [("ui-events", 0, offset, at, None, text) for offset, at, text in batch]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        live.run_view_to_end(message_file_stream(spark, src, 1), view, f"{scratch}/t", f"{scratch}/ck",
                             shuffle_partitions=2)
    return sorted(tuple(r) for r in live.read_view(spark, view, f"{scratch}/t").collect())


def test_live_traffic_counts_records_read_days_late_once(spark, scratch):
    def entry(offset, day, event="MainEntry"):
        at = dt.datetime(2024, 3, day, 12)
        return offset, at, (f'{{"event": "{event}", "site": "1", "app": "1", "count": 1, '
                            f'"timestamp": "{at.date().isoformat()}"}}')

    newest = [entry(9, 20), entry(8, 20, "SiteEntry")]
    late = [entry(1, 1), entry(2, 1, "SiteEntry"), entry(9, 20)]
    again = [entry(3, 1), entry(4, 1, "SiteEntry"), entry(1, 1)]
    got = _feed(spark, scratch, live.live_traffic(), [newest, late, again])
    assert [(r[3].day, r[4], r[5]) for r in got] == [(1, 2, 1), (20, 1, 1)]


def test_live_ad_traffic_equals_batch(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    got = _run_view(spark, root, scratch, live.live_ad_traffic())
    metric = {"AdImpression": 0, "AdClick": 1}
    seen, sums = set(), defaultdict(lambda: [None] * 2)
    for e in _decoded_events(spark, root):
        if e.event not in metric or e.timestamp is None:
            continue
        if e.timestamp < e.received_at.date() - dt.timedelta(days=2):
            continue
        row = tuple(e[f] for f in EVENT_FIELDS)
        if row in seen:
            continue
        seen.add(row)
        key = (_int_id(e.app), _int_id(e.site), e.placementId, e.timestamp)
        if e["count"] is not None:
            i = metric[e.event]
            sums[key][i] = (sums[key][i] or 0) + e["count"]
        else:
            sums[key]
    expected = [(k[0], k[1], k[2], v[0], v[1], 1, k[3]) for k, v in sums.items()]
    assert compare_rows([tuple(r) for r in got], expected) is None


def test_activity_sessions_join_late_arrivals(spark, scratch):
    def at(h, m):
        return dt.datetime(2024, 3, 31, h, m)

    batches = [[at(10, 0), at(10, 5), at(10, 10)], [at(12, 0), at(8, 0)], [at(10, 0), at(10, 20)], [at(11, 0)],
               [at(11, 30), at(10, 40)]]
    records = [[(10 * i + k, t, '{"event": "MainEntry", "site": "1"}') for k, t in enumerate(times)]
               for i, times in enumerate(batches)]
    got = _feed(spark, f"{scratch}/first", live.activity_sessions(), records[:3])
    assert got == [(1, at(8, 0), at(8, 0), 1), (1, at(10, 0), at(10, 20), 5), (1, at(12, 0), at(12, 0), 1)]
    got = _feed(spark, f"{scratch}/second", live.activity_sessions(), records)
    assert got == [(1, at(8, 0), at(8, 0), 1), (1, at(10, 0), at(12, 0), 9)]


def test_a_live_report_decodes_each_record_once(spark, scratch, monkeypatch):
    decoded, decode = spark.sparkContext.accumulator(0), live.with_decoded

    def counting(records):
        def seen(value):
            decoded.add(1)
            return value

        return decode(records.withColumn("value", F.udf(seen)("value").alias("value")))

    monkeypatch.setattr(live, "with_decoded", counting)
    at, src, view = dt.datetime(2024, 3, 29, 12), f"{scratch}/src", live.live_traffic()
    for batch in range(2):
        # Made-up records with one event of each kind of counting.
        rows = [("ui-events", 0, 10 * batch + i, at, None,
                 f'{{"event": "{event}", "timestamp": "2024-03-29", "site": "1", "app": "1", "count": 1, "uuid": "{batch}{i}"}}')
                for i, event in enumerate(["MainEntry", "SiteEntry", "Registration"])]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        live.run_view_to_end(message_file_stream(spark, src, 1), view, f"{scratch}/table", f"{scratch}/ck", shuffle_partitions=2)
    row = live.read_view(spark, view, f"{scratch}/table").first()
    assert (row.session_count, row.tab_session_count, row.registration_count) == (2, 2, 2)
    assert decoded.value == 6
