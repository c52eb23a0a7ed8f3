"""Current-state queries over a data folder: the upserted table and the
folds, histories and per-key reports built from the feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofold.functions.timeutil import utc_lit
from aerofold.operators import fold, ingest, keyed, sequence
from aerofold.plans import sqltext
from aerofold.sources import catalog


def accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events of the feed: classified, breaking no stored-table rule."""
    return ingest.accepted_events(catalog.messages(spark, data_dir))


def upserted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """flights_base upserted with every accepted event of the feed (lazy)."""
    return fold.upsert(catalog.base_table(spark, data_dir), accepted(spark, data_dir))


def flights_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's accepted events folded alone into one row per flight."""
    return fold.current_state(accepted(spark, data_dir))


def flights_state_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """As flights_current_state, first and last by event time then seq."""
    return fold.state_by_event_time(accepted(spark, data_dir))


def table_as_of(spark: SparkSession, data_dir: str, as_of: str | dt.datetime) -> DataFrame:
    """The stored table as it stood at ``as_of``: messages ingested by then.

    The ingest-time filter is pushed to the Parquet scan of the feed.
    """
    msgs = catalog.messages(spark, data_dir).where(F.col("ingested_at") <= utc_lit(as_of))
    return fold.upsert(catalog.base_table(spark, data_dir), ingest.accepted_events(msgs))


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table at 2026-03-20T00:00:00Z."""
    return table_as_of(spark, data_dir, "2026-03-20T00:00:00+00:00")


def upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key of the upserted table: inserted, updated or unchanged."""
    return keyed.upsert_changes(catalog.base_table(spark, data_dir), accepted(spark, data_dir))


def flight_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events per flight key, with first and last arrival."""
    return keyed.event_counts(accepted(spark, data_dir))


def late_event_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events that moved their flight's stored event time backwards."""
    raw = catalog.messages(spark, data_dir, balance=False)
    return sequence.late_events(accepted(spark, data_dir), catalog.base_table(spark, data_dir),
                                bounds_from=raw)


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes between consecutive arrivals of each flight."""
    raw = catalog.messages(spark, data_dir, balance=False)
    return sequence.status_transitions(accepted(spark, data_dir), bounds_from=raw)


def sql_copy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights missing from, extra in or different in the external SQL copy of the upserted table."""
    return keyed.table_differences(upserted_table(spark, data_dir), catalog.read_table(spark, data_dir, catalog.SQL_COPY))


def approx_total_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of current flights, without building the folded table.

    A HyperLogLog++ sketch over stored keys and accepted event keys: fixed
    size per task, merged once, 1% relative standard error.
    """
    keys = (catalog.base_table(spark, data_dir).select("flight_id")
            .unionByName(accepted(spark, data_dir).select("flight_id")))
    return keys.agg(F.approx_count_distinct("flight_id", 0.01).cast("double").alias("flights_estimate"))


def flight_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of the keys operators looked up."""
    return keyed.lookup_keys(catalog.base_table(spark, data_dir), catalog.key_requests(spark, data_dir))


def key_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operator request log replayed in time order: was each key found."""
    return keyed.replay_requests(catalog.base_table(spark, data_dir), catalog.key_requests(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views under their names).
_TABLE_COLS = ", ".join(f'"{c}"' for c in sqltext.TABLE)
UPSERTED_TABLE_SQL = sqltext.with_table(f"SELECT {_TABLE_COLS} FROM upserted")
FLIGHTS_CURRENT_STATE_SQL = (f"WITH {sqltext.parsed_ctes()},\n{sqltext.upsert_ctes(base=None, name='state')}\n"
                             f"SELECT {_TABLE_COLS} FROM state")
_FIRST_LAST = ("SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY \"timestamp\", seq) AS rf, "
               "row_number() OVER (PARTITION BY flight_id ORDER BY \"timestamp\" DESC, seq DESC) AS rl FROM accepted")
FLIGHTS_STATE_BY_EVENT_TIME_SQL = sqltext.with_feed(
    "SELECT f.seq AS id, f.flight_id, f.flight_number, f.airline, f.origin, f.destination, f.airport, "
    "f.scheduled_departure, l.actual_departure, f.scheduled_arrival, l.actual_arrival, l.status, "
    "l.delay_minutes, l.delay_category, l.weather_condition, l.\"timestamp\" AS event_timestamp, "
    f"f.ingested_at AS created_at FROM ({_FIRST_LAST}) f JOIN ({_FIRST_LAST}) l "
    "ON f.flight_id = l.flight_id AND f.rf = 1 AND l.rl = 1")
STATE_AS_OF_SQL = (
    "WITH early AS (SELECT * FROM flight_messages WHERE ingested_at <= TIMESTAMPTZ '2026-03-20 00:00:00+00'),\n"
    f"{sqltext.parsed_ctes('early')},\n{sqltext.upsert_ctes()}\nSELECT {_TABLE_COLS} FROM upserted")
UPSERT_CHANGES_SQL = sqltext.with_feed(
    "SELECT k.flight_id, CASE WHEN b.flight_id IS NULL THEN 'inserted' WHEN coalesce(e.n, 0) > 0 THEN 'updated' "
    "ELSE 'unchanged' END AS change, CAST(coalesce(e.n, 0) AS BIGINT) AS events FROM "
    "(SELECT flight_id FROM flights_base UNION SELECT flight_id FROM accepted) k "
    "LEFT JOIN flights_base b ON k.flight_id = b.flight_id "
    "LEFT JOIN (SELECT flight_id, count(*) AS n FROM accepted GROUP BY flight_id) e ON k.flight_id = e.flight_id")
FLIGHT_EVENT_COUNTS_SQL = sqltext.with_feed(
    "SELECT flight_id, CAST(count(*) AS BIGINT) AS events, min(seq) AS first_seq, max(seq) AS last_seq, "
    "arg_min(ingested_at, seq) AS first_ingested_at, arg_max(ingested_at, seq) AS last_ingested_at "
    "FROM accepted GROUP BY flight_id")
LATE_EVENT_OVERWRITES_SQL = sqltext.with_feed(
    "SELECT seq, flight_id, \"timestamp\", prior, "
    "CAST(floor((epoch_us(prior) - epoch_us(\"timestamp\")) / 60000000) AS BIGINT) AS behind_minutes FROM ("
    "SELECT a.seq, a.flight_id, a.\"timestamp\", greatest(b.event_timestamp, max(a.\"timestamp\") OVER ("
    "PARTITION BY a.flight_id ORDER BY a.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS prior "
    "FROM accepted a LEFT JOIN flights_base b ON a.flight_id = b.flight_id) "
    "WHERE prior IS NOT NULL AND \"timestamp\" < prior")
STATUS_TRANSITION_COUNTS_SQL = sqltext.with_feed(
    "SELECT prev AS from_status, status AS to_status, CAST(count(*) AS BIGINT) AS transitions FROM ("
    "SELECT status, lag(status) OVER (PARTITION BY flight_id ORDER BY seq) AS prev FROM accepted) "
    "WHERE prev IS NOT NULL AND prev <> status GROUP BY 1, 2")
FLIGHT_LOOKUP_SQL = (
    f"SELECT {_TABLE_COLS} FROM flights_base WHERE flight_id IN "
    "(SELECT flight_id FROM flight_key_requests WHERE request_type = 'lookup' AND flight_id IS NOT NULL)")
KEY_REQUEST_REPLAY_SQL = (
    "SELECT r.request_id, r.request_type, r.flight_id, "
    "(b.flight_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM flight_key_requests d WHERE d.request_type = 'delete' "
    "AND d.flight_id = r.flight_id AND (d.requested_at < r.requested_at OR "
    "(d.requested_at = r.requested_at AND d.request_id < r.request_id)))) AS found "
    "FROM flight_key_requests r LEFT JOIN flights_base b ON r.flight_id = b.flight_id")

_COMPARED = [c for c in sqltext.TABLE if c not in ("id", "flight_id", "created_at")]
_UNEQUAL = ", ".join(f"CASE WHEN t.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in _COMPARED)
SQL_COPY_AUDIT_SQL = sqltext.with_table(
    "SELECT * FROM (SELECT coalesce(t.flight_id, s.flight_id) AS flight_id, CASE WHEN s.flight_id IS NULL THEN 'missing' "
    "WHEN t.flight_id IS NULL THEN 'extra' ELSE 'differs' END AS finding, CASE WHEN s.flight_id IS NULL OR t.flight_id IS NULL "
    f"THEN CAST([] AS VARCHAR[]) ELSE list_filter([{_UNEQUAL}], lambda x: x IS NOT NULL) END AS differences "
    "FROM upserted t FULL JOIN sql_flights s ON t.flight_id = s.flight_id) WHERE finding <> 'differs' OR len(differences) > 0")
UPSERTED_TABLE_SQL = sqltext.naive_utc(UPSERTED_TABLE_SQL, sqltext.TABLE_TIMES)
FLIGHTS_CURRENT_STATE_SQL = sqltext.naive_utc(FLIGHTS_CURRENT_STATE_SQL, sqltext.TABLE_TIMES)
FLIGHTS_STATE_BY_EVENT_TIME_SQL = sqltext.naive_utc(FLIGHTS_STATE_BY_EVENT_TIME_SQL, sqltext.TABLE_TIMES)
STATE_AS_OF_SQL = sqltext.naive_utc(STATE_AS_OF_SQL, sqltext.TABLE_TIMES)
FLIGHT_EVENT_COUNTS_SQL = sqltext.naive_utc(FLIGHT_EVENT_COUNTS_SQL, ["first_ingested_at", "last_ingested_at"])
LATE_EVENT_OVERWRITES_SQL = sqltext.naive_utc(LATE_EVENT_OVERWRITES_SQL, ["timestamp", "prior"])
FLIGHT_LOOKUP_SQL = sqltext.naive_utc(FLIGHT_LOOKUP_SQL, sqltext.TABLE_TIMES)
