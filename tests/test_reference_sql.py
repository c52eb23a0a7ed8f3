"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from aerofold.plans import dashboard, ingest, jobs, state

QUERIES = {
    "parse_events": (ingest.parse_events, ingest.PARSE_EVENTS_SQL),
    "valid_events": (ingest.valid_events, ingest.VALID_EVENTS_SQL),
    "normalized_delays": (ingest.normalized_delays, ingest.NORMALIZED_DELAYS_SQL),
    "classified_events": (ingest.classified_events, ingest.CLASSIFIED_EVENTS_SQL),
    "classify_delay_alone": (ingest.classify_delay_alone, ingest.CLASSIFY_DELAY_ALONE_SQL),
    "constraint_violations": (ingest.constraint_violations, ingest.CONSTRAINT_VIOLATIONS_SQL),
    "quarantine_summary": (ingest.quarantine_summary, ingest.QUARANTINE_SUMMARY_SQL),
    "dropped_messages": (ingest.dropped_messages, ingest.DROPPED_MESSAGES_SQL),
    "ingest_quality_summary": (ingest.ingest_quality_summary, ingest.INGEST_QUALITY_SUMMARY_SQL),
    "duplicate_messages": (ingest.duplicate_messages, ingest.DUPLICATE_MESSAGES_SQL),
    "dedupe_events": (ingest.dedupe_events, ingest.DEDUPE_EVENTS_SQL),
    "event_json_roundtrip": (ingest.event_json_roundtrip, ingest.EVENT_JSON_ROUNDTRIP_SQL),
    "flights_current_state": (state.flights_current_state, state.FLIGHTS_CURRENT_STATE_SQL),
    "flights_state_by_event_time": (state.flights_state_by_event_time, state.FLIGHTS_STATE_BY_EVENT_TIME_SQL),
    "state_as_of": (state.state_as_of, state.STATE_AS_OF_SQL),
    "upsert_changes": (state.upsert_changes, state.UPSERT_CHANGES_SQL),
    "flight_event_counts": (state.flight_event_counts, state.FLIGHT_EVENT_COUNTS_SQL),
    "late_event_overwrites": (state.late_event_overwrites, state.LATE_EVENT_OVERWRITES_SQL),
    "status_transition_counts": (state.status_transition_counts, state.STATUS_TRANSITION_COUNTS_SQL),
    "flight_lookup": (state.flight_lookup, state.FLIGHT_LOOKUP_SQL),
    "key_request_replay": (state.key_request_replay, state.KEY_REQUEST_REPLAY_SQL),
    "kpi_summary": (dashboard.kpi_summary, dashboard.KPI_SUMMARY_SQL),
    "total_flights": (dashboard.total_flights, dashboard.TOTAL_FLIGHTS_SQL),
    "delayed_flights": (dashboard.delayed_flights, dashboard.DELAYED_FLIGHTS_SQL),
    "cancelled_flights": (dashboard.cancelled_flights, dashboard.CANCELLED_FLIGHTS_SQL),
    "on_time_flights": (dashboard.on_time_flights, dashboard.ON_TIME_FLIGHTS_SQL),
    "on_time_pct": (dashboard.on_time_pct, dashboard.ON_TIME_PCT_SQL),
    "avg_delay": (dashboard.avg_delay, dashboard.AVG_DELAY_SQL),
    "stored_table_kpis": (dashboard.stored_table_kpis, dashboard.STORED_TABLE_KPIS_SQL),
    "avg_delay_by_airline": (dashboard.avg_delay_by_airline, dashboard.AVG_DELAY_BY_AIRLINE_SQL),
    "avg_delay_by_airport": (dashboard.avg_delay_by_airport, dashboard.AVG_DELAY_BY_AIRPORT_SQL),
    "avg_delay_by_airport_top10": (dashboard.avg_delay_by_airport_top10, dashboard.AVG_DELAY_BY_AIRPORT_TOP10_SQL),
    "top_delayed_airports": (dashboard.top_delayed_airports, dashboard.TOP_DELAYED_AIRPORTS_SQL),
    "category_distribution": (dashboard.category_distribution, dashboard.CATEGORY_DISTRIBUTION_SQL),
    "delay_trend": (dashboard.delay_trend, dashboard.DELAY_TREND_SQL),
    "recent_flights": (dashboard.recent_flights, dashboard.RECENT_FLIGHTS_SQL),
    "newest_flights": (dashboard.newest_flights, dashboard.NEWEST_FLIGHTS_SQL),
    "on_time_pct_by_airline": (dashboard.on_time_pct_by_airline, dashboard.ON_TIME_PCT_BY_AIRLINE_SQL),
    "avg_delay_by_airline_airport": (dashboard.avg_delay_by_airline_airport,
                                     dashboard.AVG_DELAY_BY_AIRLINE_AIRPORT_SQL),
    "route_delay_summary": (dashboard.route_delay_summary, dashboard.ROUTE_DELAY_SUMMARY_SQL),
    "daily_kpi_series": (dashboard.daily_kpi_series, dashboard.DAILY_KPI_SERIES_SQL),
    "daily_delay_by_airline": (dashboard.daily_delay_by_airline, dashboard.DAILY_DELAY_BY_AIRLINE_SQL),
    "daily_state_history": (dashboard.daily_state_history, dashboard.DAILY_STATE_HISTORY_SQL),
    "delay_by_weather": (dashboard.delay_by_weather, dashboard.DELAY_BY_WEATHER_SQL),
    "ingest_lag_by_day": (dashboard.ingest_lag_by_day, dashboard.INGEST_LAG_BY_DAY_SQL),
    "hourly_delay_profile": (dashboard.hourly_delay_profile, dashboard.HOURLY_DELAY_PROFILE_SQL),
    "feed_upsert_batch": (jobs.feed_upsert_batch, jobs.FEED_UPSERT_BATCH_SQL),
    "flights_compacted": (jobs.flights_compacted, jobs.FLIGHTS_COMPACTED_SQL),
    "ensure_state_table": (jobs.ensure_state_table, jobs.ENSURE_STATE_TABLE_SQL),
    "flights_delete": (jobs.flights_delete, jobs.FLIGHTS_DELETE_SQL),
    "daily_snapshot": (jobs.daily_snapshot, jobs.DAILY_SNAPSHOT_SQL),
    "quarantine_reprocess": (jobs.quarantine_reprocess, jobs.QUARANTINE_REPROCESS_SQL),
    "flight_state_history": (jobs.flight_state_history, jobs.FLIGHT_STATE_HISTORY_SQL),
    "sql_copy_audit": (state.sql_copy_audit, state.SQL_COPY_AUDIT_SQL),
    "table_health": (jobs.table_health, jobs.TABLE_HEALTH_SQL),
}


def norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return [norm(x) for x in v]
    return v


def canon(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("flight_messages", "flights_base", "flight_inserts", "flight_key_requests", "sql_flights"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_dir, duck, name):
    fn, sql = QUERIES[name]
    df = fn(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    res = duck.execute(sql)
    cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert cols == df.columns
    assert len(got) == len(want)
    g, w = canon(got), canon(want)
    if name == "delay_trend":
        assert [r[0] for r in g] == [r[0] for r in w]
        assert all(a[1] == pytest.approx(b[1], rel=1e-12) for a, b in zip(g, w))
    else:
        assert g == w
