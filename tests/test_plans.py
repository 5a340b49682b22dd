"""Physical plan checks: pruning, pushdown, shuffles and the join-free daily report."""

import datetime as dt
import re

from sitepulse.operators.metrics import DAILY_TRAFFIC, build_report, restrict_days
from sitepulse.plans import rollups, traffic
from sitepulse.sinks.lake import read_lake, write_lake
from sitepulse.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_report_has_no_join(spark, data_dir):
    df = traffic.daily_traffic_all_days_job(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_sessions_branch_reads_only_needed_columns(spark, data_dir):
    df = traffic.session_count_daily_job(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(event,MainEntry)" in plan
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<event:string,site:string,app:string,count:int,timestamp:date>"]


def test_partitioned_lake_prunes_by_type_and_day(spark, data_dir, scratch):
    write_lake(tables.ui_lake(spark, f"{data_dir}/sf0.001"), f"{scratch}/lake")
    lake = read_lake(spark, f"{scratch}/lake")
    days = [dt.date(2024, 3, 28), dt.date(2024, 3, 29)]
    df = build_report(restrict_days(lake, days), DAILY_TRAFFIC)
    filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", _plan(df))
    assert len(filters) == 2
    assert all("eventType" in f and "eventDate" in f for f in filters)


def test_top_sites_limits_rows_before_the_shuffle(spark, data_dir):
    plan = _plan(rollups.top_sites_by_sessions_job(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_two_day_summary_opens_only_its_partitions(spark, data_dir, scratch):
    from sitepulse.plans.summary import REPORT_TYPES
    from sitepulse.sources.lake import read_partitions

    write_lake(tables.ui_lake(spark, f"{data_dir}/sf0.001"), f"{scratch}/lake")
    days = [dt.date(2024, 3, 28), dt.date(2024, 3, 29)]
    events = read_partitions(spark, f"{scratch}/lake", [(t, d) for t in REPORT_TYPES for d in days])
    files = events.inputFiles()
    assert files
    allowed = {f"eventType={t}/eventDate={d.isoformat()}" for t in REPORT_TYPES for d in days}
    assert all(any(a in f for a in allowed) for f in files)
