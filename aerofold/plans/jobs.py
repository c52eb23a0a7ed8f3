"""Batch jobs that write: the feed upsert, compaction, plain inserts, deletes,
the daily snapshot and the hourly health record.

Each job takes its input DataFrames and a table location; the functions
named after a query run the job over a data folder into a fresh folder
below the session's checkpoint root and return what it wrote.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from aerofold.functions.classify import is_flown
from aerofold.functions.timeutil import utc_lit
from aerofold.operators import fold, ingest, keyed, metrics, sequence
from aerofold.plans import sqltext
from aerofold.plans.state import upserted_table
from aerofold.session import new_work_dir
from aerofold.sources import catalog, stored

# Report time of the daily snapshot and health record of the sample feed.
REPORT_AS_OF = "2026-04-18T00:00:00+00:00"


class RuleViolation(RuntimeError):
    """Raised in ``on_violation="fail"`` mode when events break table rules."""


def apply_feed(spark: SparkSession, messages: DataFrame, location: str,
               stream: str, batch_id: int, on_violation: str = "quarantine", outputs=None) -> dict:
    """Parse, validate and classify a slice of the feed and apply it to the
    stored table at ``location`` as one all-or-nothing increment.

    Rule-breaking events go to the increment's quarantine with their reasons.
    Counts of messages read, dropped, quarantined and upserted, and of table
    rows written, are gathered
    by observation during the writes (no extra pass) and recorded with the
    increment.  Returns the counts, or ``{"skipped": True}`` when the batch
    had been applied before: ``stream`` and ``batch_id`` name a slice for good,
    so every new slice needs a new id.  With ``on_violation="fail"`` a batch holding
    any rule-breaking event is not applied and the call raises instead, as a
    database with those constraints would reject the whole batch.
    ``outputs(accepted_events)`` may give further tables by name, which are
    committed with the increment.
    """
    read_obs, chk_obs, up_obs = Observation("read"), Observation("checked"), Observation("upserted")
    msgs = messages.observe(read_obs, F.count(F.lit(1)).alias("read"))
    checked = (ingest.with_reasons(ingest.classified_events(msgs))
               .observe(chk_obs, F.count(F.lit(1)).alias("valid"),
                        F.count_if(F.size("reasons") > 0).alias("quarantined"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        quarantine = checked.where(F.size("reasons") > 0).select("seq", "flight_id", "reasons")
        if on_violation == "fail" and not quarantine.isEmpty():
            raise RuleViolation(f"batch {batch_id} holds events that break the stored table's rules")
        events = checked.where(F.size("reasons") == 0).drop("reasons")
        rows = fold.events_to_fold_rows(events).observe(up_obs, F.count(F.lit(1)).alias("events"))

        def counts() -> dict:
            r, c, u = read_obs.get, chk_obs.get, up_obs.get
            return {"read": r.get("read", 0), "dropped": r.get("read", 0) - c.get("valid", 0),
                    "quarantined": c.get("quarantined", 0), "upserted_events": u.get("events", 0)}

        if stored.batch_marker(spark, location, stream, batch_id) is not None:
            return {"skipped": True}
        more = outputs(events) if outputs else None
        done = stored.apply_batch(spark, location, stream, batch_id, rows, quarantine, counts, more)
        return stored.batch_marker(spark, location, stream, batch_id)["counts"] if done else {"skipped": True}
    finally:
        checked.unpersist()


def run_feed_upsert(spark: SparkSession, messages: DataFrame, base: DataFrame | str, location: str,
                    stream: str, batch_id: int) -> dict:
    """Create the stored table from ``base`` (rows, or the path of a Parquet
    table to adopt) if absent, then apply the feed slice."""
    stored.ensure_table(spark, location, initial=base)
    return apply_feed(spark, messages, location, stream, batch_id)


def feed_upsert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole feed upserted into flights_base, written as a stored table."""
    location = new_work_dir(spark, "flights")
    run_feed_upsert(spark, catalog.messages(spark, data_dir), base_path(data_dir), location, "feed", 0)
    return stored.read_current(spark, location)


def reprocess_quarantine(spark: SparkSession, messages: DataFrame, base: DataFrame, location: str) -> None:
    """Write a stored table at ``location`` from ``base`` and the feed, with
    repaired events in their place; the others stay in its quarantine."""
    checked = ingest.with_reasons(ingest.classified_events(messages))
    rejected_path = new_work_dir(spark, "rejected")
    checked.where(F.size("reasons") > 0).write.parquet(rejected_path)
    rejected = spark.read.parquet(rejected_path)
    accepted = ingest.accepted_events(messages)
    wanted = rejected.where("airline is null").select("flight_id").distinct()
    known = fold.upsert(*(rows.join(wanted, "flight_id", "left_semi") for rows in (base, accepted)))
    repaired, unrepaired = ingest.repair_events(rejected, known)
    stored.ensure_table(spark, location, initial=base)
    stored.apply_batch(spark, location, "feed", 0, fold.events_to_fold_rows(accepted.unionByName(repaired)), unrepaired)


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table rebuilt with the quarantined events that could be repaired."""
    location = new_work_dir(spark, "flights")
    reprocess_quarantine(spark, catalog.messages(spark, data_dir), catalog.base_table(spark, data_dir), location)
    return stored.read_current(spark, location)


def write_history(spark: SparkSession, accepted: DataFrame, base: DataFrame, location: str,
                  bounds_from: DataFrame | None = None) -> DataFrame:
    """Write every version of each stored row, with its period of validity, and read it back."""
    opened_path = new_work_dir(spark, "versions")
    sequence.opened_versions(accepted, base, bounds_from=bounds_from).write.parquet(opened_path)
    sequence.number_versions(spark.read.parquet(opened_path)).write.parquet(location)
    return spark.read.parquet(location)


def flight_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions that the stored table goes through as the feed arrives."""
    messages = catalog.messages(spark, data_dir)
    return write_history(spark, ingest.accepted_events(messages), catalog.base_table(spark, data_dir),
                         new_work_dir(spark, "history"), catalog.messages(spark, data_dir, balance=False))


def base_path(data_dir: str) -> str:
    return os.path.abspath(catalog.table_path(data_dir, catalog.BASE))


def flights_compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upserted table compacted into one version sorted by event time."""
    location = new_work_dir(spark, "flights")
    run_feed_upsert(spark, catalog.messages(spark, data_dir), base_path(data_dir), location, "feed", 0)
    stored.compact(spark, location)
    return stored.read_current(spark, location)


def ensure_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensure a stored table at the data folder's flights_base location.

    It already holds a table, so nothing is written; the rows are returned.
    """
    location = catalog.table_path(data_dir, catalog.BASE)
    stored.ensure_table(spark, location)
    return stored.read_current(spark, location)


def insert_rows(spark: SparkSession, location: str, inserts: DataFrame,
                created_at=None) -> tuple[DataFrame, DataFrame]:
    """Apply plain inserts in insert_id order as a new table version.

    Returns (table, failures); failures (insert_id, flight_id, reason) are
    also written beside the table under ``insert_failures``.  If another writer
    replaces the version meanwhile, the call fails and changes nothing.
    """
    after, absorbed = stored.version_number(spark, location), stored.absorbed_now(spark, location)
    rows = stored.read_stored_rows(spark, location)
    winners, failed = keyed.plan_inserts(rows, inserts)
    top = rows.agg(F.max("id").alias("m")).first()["m"]
    created = created_at if created_at is not None else F.current_timestamp()
    new_rows = stored.flatten(stored.unflatten(keyed.inserted_rows(winners, int(top or 0), created)))
    info = stored.commit_version(spark, location, rows.unionByName(new_rows), absorbed=absorbed, after=after)
    fail_path = os.path.join(location, "insert_failures", f"{info['number']:012d}")
    failed.write.mode("errorifexists").parquet(fail_path)
    return stored.read_current(spark, location), spark.read.parquet(fail_path)


def flights_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """flights_base with the hand-entered inserts applied row by row."""
    location = new_work_dir(spark, "flights")
    stored.ensure_table(spark, location, initial=base_path(data_dir))
    table, _ = insert_rows(spark, location, catalog.inserts(spark, data_dir))
    return table


def delete_rows(spark: SparkSession, location: str, requests: DataFrame) -> DataFrame:
    """Write a new table version without the rows named by delete requests.

    Pending increments are folded into the new version, so a deleted row
    cannot come back from an increment written before the delete.
    """
    stored.rewrite(spark, location, lambda rows: keyed.delete_keys(rows, requests))
    return stored.read_current(spark, location)


def flights_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """flights_base without the rows named by operator delete requests."""
    location = new_work_dir(spark, "flights")
    stored.ensure_table(spark, location, initial=base_path(data_dir))
    return delete_rows(spark, location, catalog.key_requests(spark, data_dir))


def snapshot_rows(table: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Report rows: flights per category, and mean delay per airline.

    Columns as_of, section, position, label, value, line; positions count
    from 1 by value descending, ties by label.
    """
    cats = (table.groupBy(F.col("delay_category").alias("label"))
            .agg(F.count(F.lit(1)).cast("double").alias("value"))
            .withColumn("section", F.lit("category"))
            .withColumn("line", F.format_string("%s: %d", F.col("label"), F.col("value").cast("bigint"))))
    airlines = (table.where(is_flown(F.col("status")))
                .groupBy(F.col("airline").alias("label"))
                .agg(metrics.round1(F.avg("delay_minutes")).cast("double").alias("value"))
                .withColumn("section", F.lit("airline"))
                .withColumn("line", F.format_string("%s: %.1f min", F.col("label"), F.col("value"))))
    order = Window.partitionBy("section").orderBy(F.desc("value"), F.asc("label"))
    return (cats.unionByName(airlines)
            .select(utc_lit(as_of).alias("as_of"), "section",
                    F.row_number().over(order).cast("int").alias("position"),
                    "label", "value", "line"))


def append_report(rows: DataFrame, log_path: str) -> None:
    """Append report rows to a report table (Parquet, append only)."""
    rows.write.mode("append").parquet(log_path)


def daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily snapshot of the upserted table, appended to a report log."""
    log_path = os.path.join(new_work_dir(spark, "reports"), "daily_snapshot")
    append_report(snapshot_rows(upserted_table(spark, data_dir), REPORT_AS_OF), log_path)
    return spark.read.parquet(log_path)


def health_row(table: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """One status row: as_of, total_rows, status 'OK'."""
    return table.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows")).select(
        utc_lit(as_of).alias("as_of"), "total_rows", F.lit("OK").alias("status"))


def table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly health record of the upserted table, appended to a log.

    Reading the table is part of the same job, so a table that cannot be
    read fails the job before anything is appended.
    """
    log_path = os.path.join(new_work_dir(spark, "reports"), "table_health")
    append_report(health_row(upserted_table(spark, data_dir), REPORT_AS_OF), log_path)
    return spark.read.parquet(log_path)


def export_stored_table(spark: SparkSession, location: str, url: str, target: str,
                        staging: str, properties: dict | None = None) -> None:
    """Merge the current stored table into an external SQL table by flight_id
    (see :mod:`aerofold.sources.jdbc` for the transaction and retry policy)."""
    from aerofold.sources import jdbc
    jdbc.export_table(stored.read_current(spark, location), url, target, staging, properties)


# Reference SQL (DuckDB, tables registered as views under their names).
_TABLE_COLS = ", ".join(f'"{c}"' for c in sqltext.TABLE)
FEED_UPSERT_BATCH_SQL = sqltext.with_table(f"SELECT {_TABLE_COLS} FROM upserted")
ENSURE_STATE_TABLE_SQL = f"SELECT {_TABLE_COLS} FROM flights_base"
FLIGHTS_DELETE_SQL = (
    f"SELECT {_TABLE_COLS} FROM flights_base WHERE flight_id NOT IN (SELECT flight_id FROM flight_key_requests "
    "WHERE request_type = 'delete' AND flight_id IS NOT NULL)")
_AS_OF = "TIMESTAMPTZ '2026-04-18 00:00:00+00'"
DAILY_SNAPSHOT_SQL = sqltext.with_table(
    f"SELECT {_AS_OF} AS as_of, section, CAST(row_number() OVER (PARTITION BY section ORDER BY value DESC, label) "
    "AS INTEGER) AS position, label, value, line FROM ("
    "SELECT 'category' AS section, delay_category AS label, CAST(count(*) AS DOUBLE) AS value, "
    "printf('%s: %d', delay_category, count(*)) AS line FROM upserted GROUP BY delay_category "
    "UNION ALL SELECT 'airline', airline, v, printf('%s: %.1f min', airline, v) FROM ("
    f"SELECT airline, {sqltext.round1('sum(delay_minutes)', 'count(*)')} AS v FROM upserted "
    "WHERE status <> 'CANCELLED' GROUP BY airline))")
TABLE_HEALTH_SQL = sqltext.with_table(
    f"SELECT {_AS_OF} AS as_of, CAST(count(*) AS BIGINT) AS total_rows, 'OK' AS status FROM upserted")

QUARANTINE_REPROCESS_SQL = f"""WITH {sqltext.parsed_ctes()},
{sqltext.upsert_ctes()},
repaired AS (
  SELECT c.* EXCLUDE (reasons) REPLACE (coalesce(c.airline, u.airline) AS airline, coalesce(c.airport, c.origin) AS airport)
  FROM checked c LEFT JOIN upserted u ON c.flight_id = u.flight_id
  WHERE len(c.reasons) > 0 AND list_has_all(['airline_null', 'airport_null'], c.reasons)
    AND coalesce(c.airline, u.airline) IS NOT NULL
),
together AS (SELECT * FROM accepted UNION ALL BY NAME SELECT * FROM repaired),
{sqltext.upsert_ctes("together", name="rebuilt")}
SELECT {_TABLE_COLS} FROM rebuilt"""
_VERSION_COLS = ", ".join("flight_id" if c == "flight_id" else f"{'first_kept' if c in sqltext.KEPT else 'repl'}.{c} AS {c}"
                          for c in sqltext.TABLE)
FLIGHT_STATE_HISTORY_SQL = sqltext.with_table(
    f"SELECT {_VERSION_COLS}, row_number() OVER v AS version, valid_from, lead(valid_from) OVER v AS valid_to FROM ("
    "SELECT *, CASE WHEN ord > -9223372036854775808 THEN kept.created_at END AS valid_from, "
    "first_value(kept) OVER w AS first_kept, lag(repl) OVER w AS before, row_number() OVER w AS place "
    "FROM fold_rows_upserted WINDOW w AS (PARTITION BY flight_id ORDER BY ord)) "
    "WHERE place = 1 OR repl IS DISTINCT FROM before WINDOW v AS (PARTITION BY flight_id ORDER BY ord)")
QUARANTINE_REPROCESS_SQL = sqltext.naive_utc(QUARANTINE_REPROCESS_SQL, sqltext.TABLE_TIMES)
FLIGHT_STATE_HISTORY_SQL = sqltext.naive_utc(FLIGHT_STATE_HISTORY_SQL, [*sqltext.TABLE_TIMES, "valid_from", "valid_to"])
FEED_UPSERT_BATCH_SQL = sqltext.naive_utc(FEED_UPSERT_BATCH_SQL, sqltext.TABLE_TIMES)
ENSURE_STATE_TABLE_SQL = sqltext.naive_utc(ENSURE_STATE_TABLE_SQL, sqltext.TABLE_TIMES)
FLIGHTS_DELETE_SQL = sqltext.naive_utc(FLIGHTS_DELETE_SQL, sqltext.TABLE_TIMES)
DAILY_SNAPSHOT_SQL = sqltext.naive_utc(DAILY_SNAPSHOT_SQL, ["as_of"])
TABLE_HEALTH_SQL = sqltext.naive_utc(TABLE_HEALTH_SQL, ["as_of"])
FLIGHTS_COMPACTED_SQL = FEED_UPSERT_BATCH_SQL
