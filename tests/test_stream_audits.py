"""Stream audits and the live quarantine rate against plain-Python counts over the stored records."""

import json
from collections import defaultdict
from sitepulse.plans.ingest import quarantine_bad_messages_job
from sitepulse.schema import POSITION_COLUMNS
from sitepulse.sources import tables
from sitepulse.sources.kafka import message_file_stream, record_values
from sitepulse.streaming import live
from sitepulse.testing import compare_rows
from tests.test_streaming import _write_source


def test_quarantine_rate_equals_batch(spark, data_dir, scratch):
    root, view = f"{data_dir}/odd", live.quarantine_rate()
    for part in (1, 0):
        _write_source(spark, root, f"{scratch}/src", 2, [part])
        live.run_view_to_end(message_file_stream(spark, f"{scratch}/src", 1), view, f"{scratch}/t", f"{scratch}/ck")
    bad = {tuple(r) for r in quarantine_bad_messages_job(spark, root).select(*POSITION_COLUMNS).collect()}
    counts = defaultdict(lambda: [0, 0])
    for r in record_values(tables.ui_messages(spark, root)).collect():
        hour = counts[r.topic, r.received_at.replace(minute=0, second=0, microsecond=0)]
        hour[0] += 1
        hour[1] += (r.topic, r.kafka_partition, r.kafka_offset) in bad
    expected = [(*k, n, b, b / n) for k, (n, b) in counts.items()]
    assert compare_rows([tuple(r) for r in live.read_view(spark, view, f"{scratch}/t").collect()], expected) is None
