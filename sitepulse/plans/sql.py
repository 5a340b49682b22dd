"""Shared fragments of the DuckDB check SQL kept beside each job."""

from __future__ import annotations


def int_id_sql(col: str) -> str:
    """DuckDB expression reading a raw id as INT, like ``parse_int_id``."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS INTEGER) END)"


EVENT_COLUMNS_SQL = (
    'event, namespace, host, path, method, site, app, code, referer, origin, page, '
    '"adId", "placementId", "count", "timestamp", source, uuid'
)


def weighted_sum_sql(event_type: str, alias: str) -> str:
    return f"CAST(SUM(CASE WHEN event = '{event_type}' THEN \"count\" END) AS BIGINT) AS {alias}"


def traffic_rows_sql(where: str = "TRUE", source: str = "ui_lake") -> str:
    """Sessions rows as they are plus distinct rows of the four other types."""
    return (
        f"SELECT event, site, app, \"timestamp\", \"count\" FROM {source} s "
        f"WHERE event = 'MainEntry' AND ({where}) "
        "UNION ALL "
        "SELECT event, site, app, \"timestamp\", \"count\" FROM ("
        f"SELECT DISTINCT {EVENT_COLUMNS_SQL} FROM {source} s "
        "WHERE event IN ('SiteEntry', 'ValidateClickToGive', 'Registration', "
        f"'RegistrationConfirmed') AND ({where}))"
    )


def daily_traffic_sql(where: str = "TRUE", source: str = "ui_lake") -> str:
    """The five daily traffic metrics as report rows."""
    return (
        f"SELECT {int_id_sql('app')} AS application_id, {int_id_sql('site')} AS site_id, "
        "CAST(1 AS INTEGER) AS record_type_id, \"timestamp\" AS traffic_date, "
        + ", ".join(
            [
                weighted_sum_sql("MainEntry", "session_count"),
                weighted_sum_sql("SiteEntry", "tab_session_count"),
                weighted_sum_sql("ValidateClickToGive", "donation_count"),
                weighted_sum_sql("Registration", "registration_count"),
                weighted_sum_sql("RegistrationConfirmed", "confirmed_registration_count"),
            ]
        )
        + f" FROM ({traffic_rows_sql(where, source)}) r GROUP BY 1, 2, 4"
    )


REPORT_COLUMNS_SQL = (
    "application_id, site_id, record_type_id, traffic_date, session_count, tab_session_count, "
    "donation_count, registration_count, confirmed_registration_count"
)


def upserted_report_sql(new_sql: str) -> str:
    """The stored report after replacing every key of ``new_sql``'s rows (NULL matching NULL)."""
    match = " AND ".join(
        f"n.{k} IS NOT DISTINCT FROM r.{k}" for k in ("application_id", "site_id", "traffic_date")
    )
    return (
        f"WITH n AS ({new_sql}) SELECT {REPORT_COLUMNS_SQL} FROM traffic_report r "
        f"WHERE NOT EXISTS (SELECT 1 FROM n WHERE {match}) "
        f"UNION ALL SELECT {REPORT_COLUMNS_SQL} FROM n"
    )


COMMITTED_UI_ROWS_SQL = (
    "SELECT * FROM ui_landed WHERE batch_id IN "
    "(SELECT batch_id FROM landing_batches WHERE stream = 'ui' AND committed)"
)
