"""Daily metric reports described as data: keys plus one entry per metric.

Every report of the library is a weighted count (``sum(count)``) of events of
one exact type, grouped by integer site and application ids, the event day and
report-specific extra keys. A metric either deduplicates whole rows first or,
like sessions, counts every row.

One builder serves all of them and plans a single aggregation per report
instead of one aggregation per metric followed by outer joins:

* rows of non-deduplicated types go straight into the aggregation, whose
  map-side partial step collapses them to one row per key and task;
* rows of the other types pass through :func:`dedup_events` first;
* the two branches are concatenated and grouped once, with one conditional
  sum per metric, so a metric without rows is NULL rather than 0.

On a lake partitioned by ``eventType``/``eventDate`` the type and day filters
become partition filters, and the two branches read disjoint partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.ids import parse_int_id
from sitepulse.operators.dedup import dedup_events


@dataclass(frozen=True)
class Metric:
    """A weighted count of events of one exact type."""

    name: str
    event_type: str
    dedup: bool = True


@dataclass(frozen=True)
class ReportSpec:
    """Keys (name and builder of its column from event fields) and metrics."""

    keys: tuple[tuple[str, Callable[[], Column]], ...]
    metrics: tuple[Metric, ...]

    @property
    def key_names(self) -> list[str]:
        return [k for k, _ in self.keys]


def app_id() -> Column:
    return parse_int_id("app")


def site_id() -> Column:
    return parse_int_id("site")


def event_day() -> Column:
    return F.col("timestamp")


def raw(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


DAILY_KEYS = (("application_id", app_id), ("site_id", site_id), ("traffic_date", event_day))

# The five metrics of the daily traffic report; sessions are not deduplicated.
TRAFFIC_METRICS = (
    Metric("session_count", "MainEntry", dedup=False),
    Metric("tab_session_count", "SiteEntry"),
    Metric("donation_count", "ValidateClickToGive"),
    Metric("registration_count", "Registration"),
    Metric("confirmed_registration_count", "RegistrationConfirmed"),
)

DAILY_TRAFFIC = ReportSpec(DAILY_KEYS, TRAFFIC_METRICS)


def ad_traffic_spec(click_type: str = "AdClick") -> ReportSpec:
    """Impressions and clicks per placement."""
    return ReportSpec(
        DAILY_KEYS + (("content_ad_placement_id", raw("placementId")),),
        (Metric("impression_count", "AdImpression"), Metric("click_count", click_type)),
    )


def ad_rotation_spec(click_type: str = "AdClick") -> ReportSpec:
    """Impressions and clicks per ad within each placement."""
    return ReportSpec(
        DAILY_KEYS + (("placement_id", raw("placementId")), ("ad_id", raw("adId"))),
        (Metric("impression_count", "AdImpression"), Metric("click_count", click_type)),
    )


def origin_clicks_spec(event_type: str) -> ReportSpec:
    """Clicks of one type per origin code (the raw ``code`` text)."""
    return ReportSpec(
        DAILY_KEYS + (("origin_code", raw("code")),),
        (Metric("click_count", event_type),),
    )


def _type_filter(events: DataFrame, types: Sequence[str]) -> DataFrame:
    cond = F.col("event").isin(*types)
    if "eventType" in events.columns:
        cond = F.col("eventType").isin(*types) & cond
    return events.where(cond)


def restrict_days(events: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Rows whose event day is one of ``days`` (a partition filter on a partitioned lake)."""
    lits = [F.lit(d) for d in days]
    cond = F.col("timestamp").isin(*lits)
    if "eventDate" in events.columns:
        cond = F.col("eventDate").isin(*lits) & cond
    return events.where(cond)


def window_days(as_of: str | dt.date, lookback_days: int = 1) -> list[dt.date]:
    """``as_of`` and the ``lookback_days`` days before it."""
    end = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    return [end - dt.timedelta(days=i) for i in range(lookback_days, -1, -1)]


def metric_sums(spec: ReportSpec) -> list[Column]:
    """One conditional sum per metric, over rows with ``event`` and ``count``; NULL without rows."""
    return [F.sum(F.when(F.col("event") == F.lit(m.event_type), F.col("count"))).cast("long").alias(m.name)
            for m in spec.metrics]


def build_report(events: DataFrame, spec: ReportSpec,
                 days: Sequence[dt.date] | None = None) -> DataFrame:
    """Aggregate ``spec``'s metrics per key over ``events`` (optionally only ``days``).

    One output row per key having a row of any of the spec's types; NULL is a
    key value of its own.
    """
    plain = [m.event_type for m in spec.metrics if not m.dedup]
    deduped = [m.event_type for m in spec.metrics if m.dedup]
    if set(plain) & set(deduped):
        raise ValueError("an event type cannot be both deduplicated and counted raw")
    base = events if days is None else restrict_days(events, days)
    key_cols = [builder().alias(name) for name, builder in spec.keys]
    branches = []
    if plain:
        branches.append(_type_filter(base, plain).select(*key_cols, "event", "count"))
    if deduped:
        branches.append(
            dedup_events(_type_filter(base, deduped)).select(*key_cols, "event", "count")
        )
    rows = reduce(DataFrame.unionByName, branches)
    return rows.groupBy(*spec.key_names).agg(*metric_sums(spec))


def metric_table(events: DataFrame, metric: Metric, days: Sequence[dt.date] | None = None) -> DataFrame:
    """One metric per (site_id, application_id, traffic_date)."""
    spec = ReportSpec(
        (("site_id", site_id), ("application_id", app_id), ("traffic_date", event_day)),
        (metric,),
    )
    return build_report(events, spec, days)


def as_report_rows(agg: DataFrame, columns: Sequence[str], record_type_id: int = 1) -> DataFrame:
    """Project aggregated rows onto report columns, adding ``record_type_id``."""
    return agg.withColumn("record_type_id", F.lit(record_type_id).cast("int")).select(*columns)
