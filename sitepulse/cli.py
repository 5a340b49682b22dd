"""Command-line entry points for scheduled runs: ingest, organise, summaries, backfill, compact.

Run with ``spark-submit`` (or ``python -m sitepulse``) on the cluster, for example::

    python -m sitepulse summarise --lake /data/lake/ui --report /data/report/traffic --as-of 2024-03-29
    python -m sitepulse organise --landed /data/landing/ui_landed --batches /data/landing/batches \\
        --lake /data/lake/ui --ledger /data/ledger/ui
    python -m sitepulse ingest --kafka broker:9092 --landing /data/landing/ui \\
        --quarantine /data/quarantine/ui --checkpoint /data/checkpoints/ingest

Every path is an argument; the session takes its settings from the cluster,
with the library's recommended settings as defaults.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sitepulse.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="sitepulse", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    ing = sub.add_parser("ingest", help="decode UI event records into landing batches and a quarantine")
    src = ing.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="Kafka bootstrap servers")
    src.add_argument("--record-files", help="folder of record files shaped like the message table")
    src.add_argument("--line-files", help="folder of text files, one JSON record per line")
    ing.add_argument("--topics", default="ui-events,ui-events-mobile")
    ing.add_argument("--max-offsets", type=int, help="most Kafka records to read in one micro-batch")
    ing.add_argument("--landing", required=True)
    ing.add_argument("--quarantine", required=True)
    ing.add_argument("--checkpoint", required=True)
    ing.add_argument("--state-partitions", type=int)
    ing.add_argument("--available-now", action="store_true", help="process what is available, then stop")

    again = sub.add_parser("replay", help="land quarantined records that the decoder can read by now")
    again.add_argument("--landing", required=True)
    again.add_argument("--quarantine", required=True)

    org = sub.add_parser("organise", help="move committed landing batches into a partitioned lake")
    org.add_argument("--stream", choices=["ui", "orders"], default="ui")
    org.add_argument("--landed", help="landed rows (Parquet) carrying batch_id")
    org.add_argument("--batches", help="batch registry (Parquet) with the committed flag")
    org.add_argument("--landing-dir", help="stream landing folder of batch_id=<id> batches")
    org.add_argument("--lake", required=True)
    org.add_argument("--ledger", required=True)
    org.add_argument("--table", help="catalog table over the lake; needed once the lake has been compacted")

    summ = sub.add_parser("summarise", help="recompute as_of and the days before, upsert into the report")
    summ.add_argument("--lake", required=True)
    summ.add_argument("--table", help="catalog table over the lake; needed once the lake has been compacted")
    summ.add_argument("--report", help="date-partitioned Parquet report")
    summ.add_argument("--jdbc-url", help="SQL database holding the report table")
    summ.add_argument("--jdbc-table", default="traffic_report")
    summ.add_argument("--as-of", default=None, help="YYYY-MM-DD (default: today in UTC)")
    summ.add_argument("--lookback-days", type=int, default=1)

    orders = sub.add_parser("summarise-orders", help="bring the daily order report up to date with new landing folders")
    orders.add_argument("--landing-dir", required=True, help="order landing folder of batch_id=<id> batches")
    orders.add_argument("--report", required=True, help="folder of the report and the order states behind it")

    ads = sub.add_parser("summarise-ads", help="refresh the four ad and link reports for as_of and the day before")
    ads.add_argument("--lake", required=True)
    ads.add_argument("--reports", help="folder of the date-partitioned Parquet reports")
    ads.add_argument("--jdbc-url", help="SQL database holding the report tables")
    ads.add_argument("--as-of", default=None, help="YYYY-MM-DD (default: today in UTC)")

    undo = sub.add_parser("rollback", help="take faulty landing batches out of the lake and repair the report")
    undo.add_argument("--lake", required=True)
    undo.add_argument("--report", required=True)
    undo.add_argument("--log", required=True, help="folder that keeps the report keys of rolled back batches")
    undo.add_argument("--first-batch", type=int, required=True)
    undo.add_argument("--last-batch", type=int, required=True)

    back = sub.add_parser("backfill", help="run the summary for every lake day, resumably")
    back.add_argument("--lake", required=True)
    back.add_argument("--report", required=True)
    back.add_argument("--progress", required=True)

    comp = sub.add_parser("compact", help="rewrite fragmented lake partitions, swapping each atomically")
    comp.add_argument("--table", required=True, help="catalog table over the lake")
    comp.add_argument("--location", required=True)
    comp.add_argument("--target-mb", type=int, default=128)
    comp.add_argument("--register", action="store_true", help="register the table over the location first")
    return p


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one parsed command on ``spark``."""
    if args.command == "ingest":
        from sitepulse.sources.kafka import kafka_stream, message_file_stream
        from sitepulse.streaming import ingest

        if args.line_files:
            q = ingest.start_line_ingest(ingest.line_stream(spark, args.line_files), args.landing,
                                         args.quarantine, args.checkpoint, available_now=args.available_now)
        else:
            records = (kafka_stream(spark, args.kafka, args.topics, max_offsets=args.max_offsets) if args.kafka
                       else message_file_stream(spark, args.record_files))
            q = ingest.start_ingest(records, args.landing, args.quarantine, args.checkpoint, args.topics,
                                    available_now=args.available_now, state_partitions=args.state_partitions)
        q.awaitTermination()
    elif args.command == "replay":
        from sitepulse.streaming.replay import replay_quarantine

        replay_quarantine(spark, args.quarantine, args.landing)
    elif args.command == "organise":
        from sitepulse.plans.summary import organise_stream_landing
        from sitepulse.sinks import lake

        if args.landing_dir:
            organise_stream_landing(spark, args.landing_dir, args.lake, args.ledger, args.stream, args.table)
        else:
            landed, batches = spark.read.parquet(args.landed), spark.read.parquet(args.batches)
            step = lake.organise_ui_events if args.stream == "ui" else lake.organise_orders
            step(spark, landed, batches, args.lake, args.ledger, args.table)
    elif args.command == "summarise":
        from sitepulse.plans import summary
        from sitepulse.sinks.report import upsert_jdbc

        as_of = dt.date.fromisoformat(args.as_of) if args.as_of else dt.datetime.now(dt.timezone.utc).date()
        if args.jdbc_url:
            upsert_jdbc(spark, summary.two_day_rows(spark, args.lake, as_of, args.lookback_days, args.table),
                        args.jdbc_url, args.jdbc_table)
        else:
            summary.daily_traffic_summary(spark, args.lake, args.report, as_of, args.lookback_days, args.table)
    elif args.command == "summarise-orders":
        from sitepulse.plans.order_report import refresh_order_report

        refresh_order_report(spark, args.landing_dir, args.report)
    elif args.command == "summarise-ads":
        from sitepulse.plans.ads import refresh_ad_reports

        as_of = dt.date.fromisoformat(args.as_of) if args.as_of else dt.datetime.now(dt.timezone.utc).date()
        refresh_ad_reports(spark, args.lake, as_of, args.reports, args.jdbc_url)
    elif args.command == "rollback":
        from sitepulse.plans.rollback import roll_back_batches

        roll_back_batches(spark, args.lake, args.report, args.log, args.first_batch, args.last_batch)
    elif args.command == "backfill":
        from sitepulse.plans import summary

        summary.backfill(spark, args.lake, args.report, args.progress)
    elif args.command == "compact":
        from sitepulse.sinks import compaction

        if args.register:
            compaction.register_lake_table(spark, args.table, args.location)
        compaction.compact_table(spark, args.table, args.location, args.target_mb)


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    run(build_session(app_name=f"sitepulse-{args.command}"), args)


if __name__ == "__main__":
    main()
