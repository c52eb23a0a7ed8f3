"""Feed ingest queries over a data folder: parsing, validation, drop reasons,
quality counts, re-sent copies and the JSON encoding of flight rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofold.functions.encode import event_body, event_key
from aerofold.operators import ingest, keyed
from aerofold.plans import sqltext
from aerofold.schema import EVENT_NAMES
from aerofold.session import new_work_dir
from aerofold.sources import catalog


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed message parsed against the 14-field event schema."""
    return ingest.parse_events(catalog.messages(spark, data_dir))


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events that carry every required field."""
    return ingest.valid_events(catalog.messages(spark, data_dir))


def normalized_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events with missing or negative delays clamped to 0."""
    return ingest.normalize_delays(ingest.valid_events(catalog.messages(spark, data_dir)))


def classified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, clamped events with their delay category."""
    return ingest.classified_events(catalog.messages(spark, data_dir))


def classify_delay_alone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay classification on every parsed message, UNKNOWN exposed."""
    return ingest.classify_alone(catalog.messages(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified events that break stored-table rules, with every broken rule,
    written to a quarantine table and read back."""
    path = os.path.join(new_work_dir(spark, "quarantine"), "violations")
    ingest.constraint_violations(catalog.messages(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined events per broken rule."""
    return ingest.quarantine_summary(ingest.constraint_violations(catalog.messages(spark, data_dir)))


def dropped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages dropped by parsing and validation, with the reason."""
    return ingest.dropped_messages(catalog.messages(spark, data_dir))


def ingest_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per ingest outcome."""
    return ingest.ingest_quality_summary(catalog.messages(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sent messages: byte-equal key and body arriving more than once."""
    return keyed.duplicate_messages(catalog.messages(spark, data_dir))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-arrived classified event of each flight key."""
    return keyed.dedupe_last(ingest.classified_events(catalog.messages(spark, data_dir)))


def encode_messages(table: DataFrame) -> DataFrame:
    """Stored flight rows as keyed JSON event messages (msg_key, msg_value)."""
    return table.select(event_key(F.col("flight_id")).alias("msg_key"),
                        event_body({"timestamp": "event_timestamp"}).alias("msg_value"))


def publish_messages(table: DataFrame, path: str) -> None:
    """Write stored rows as keyed JSON messages to a folder (Parquet)."""
    encode_messages(table).write.mode("errorifexists").parquet(path)


def publish_to_kafka(table: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish stored rows as keyed JSON messages to a Kafka topic.

    Needs the Spark Kafka connector on the classpath.
    """
    (encode_messages(table).select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """flights_base published as keyed JSON event messages to a folder."""
    path = os.path.join(new_work_dir(spark, "published"), "messages")
    publish_messages(catalog.base_table(spark, data_dir), path)
    return spark.read.parquet(path)


def event_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """flights_base encoded as messages and parsed back: the 14 event fields."""
    msgs = encode_messages(catalog.base_table(spark, data_dir))
    return ingest.parse_bodies(msgs).select("event.*").select(*EVENT_NAMES)


# Reference SQL (DuckDB, tables registered as views under their names),
# used by the tests as an independent statement of each result.
_EVENT_COLS = ", ".join(f'"{c}"' for c in sqltext.EVENT_FIELDS)
PARSE_EVENTS_SQL = sqltext.with_feed(f"SELECT seq, ingested_at, {_EVENT_COLS} FROM parsed")
VALID_EVENTS_SQL = sqltext.with_feed(
    f"SELECT seq, ingested_at, {_EVENT_COLS} FROM parsed WHERE seq IN (SELECT seq FROM classified)")
NORMALIZED_DELAYS_SQL = sqltext.with_feed(f"SELECT seq, ingested_at, {_EVENT_COLS} FROM classified")
CLASSIFIED_EVENTS_SQL = sqltext.with_feed(f"SELECT seq, ingested_at, {_EVENT_COLS}, delay_category FROM classified")
CLASSIFY_DELAY_ALONE_SQL = sqltext.with_feed(
    f"SELECT seq, status, delay_minutes, {sqltext.category('status', 'delay_minutes')} AS delay_category "
    "FROM parsed")
CONSTRAINT_VIOLATIONS_SQL = sqltext.with_feed("SELECT seq, flight_id, reasons FROM violations")
QUARANTINE_SUMMARY_SQL = sqltext.with_feed(
    "SELECT reason, CAST(count(*) AS BIGINT) AS events FROM (SELECT unnest(reasons) AS reason FROM violations) "
    "GROUP BY reason")
_OUTCOME = ("CASE WHEN o.msg_value IS NULL THEN 'null_body' WHEN NOT o.is_object THEN 'malformed' "
            "WHEN len(o.missing) > 0 THEN 'missing_required' WHEN v.seq IS NOT NULL THEN 'rejected' "
            "ELSE 'accepted' END")
DROPPED_MESSAGES_SQL = sqltext.with_feed(
    f"SELECT o.seq, {_OUTCOME} AS reason, CASE WHEN o.msg_value IS NULL OR NOT o.is_object "
    "THEN CAST([] AS VARCHAR[]) ELSE o.missing END AS missing "
    "FROM outcomes o LEFT JOIN violations v ON o.seq = v.seq "
    "WHERE o.msg_value IS NULL OR NOT o.is_object OR len(o.missing) > 0")
INGEST_QUALITY_SUMMARY_SQL = sqltext.with_feed(
    "SELECT k.outcome, CAST(coalesce(n.messages, 0) AS BIGINT) AS messages FROM "
    "(VALUES ('null_body'), ('malformed'), ('missing_required'), ('rejected'), ('accepted')) k(outcome) "
    f"LEFT JOIN (SELECT {_OUTCOME} AS outcome, count(*) AS messages FROM outcomes o "
    "LEFT JOIN violations v ON o.seq = v.seq GROUP BY 1) n ON k.outcome = n.outcome")
DUPLICATE_MESSAGES_SQL = (
    "SELECT msg_key, min(seq) AS first_seq, max(seq) AS last_seq, CAST(count(*) AS BIGINT) AS copies "
    "FROM flight_messages GROUP BY msg_key, msg_value HAVING count(*) > 1")
DEDUPE_EVENTS_SQL = sqltext.with_feed(
    f"SELECT seq, ingested_at, {_EVENT_COLS}, delay_category FROM "
    "(SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY seq DESC) AS rn FROM classified) WHERE rn = 1")
EVENT_JSON_ROUNDTRIP_SQL = (
    "SELECT flight_id, flight_number, airline, origin, destination, airport, scheduled_departure, "
    "actual_departure, scheduled_arrival, actual_arrival, status, delay_minutes, weather_condition, "
    "event_timestamp AS \"timestamp\" FROM flights_base")

PARSE_EVENTS_SQL = sqltext.naive_utc(PARSE_EVENTS_SQL, sqltext.EVENT_TIMES)
VALID_EVENTS_SQL = sqltext.naive_utc(VALID_EVENTS_SQL, sqltext.EVENT_TIMES)
NORMALIZED_DELAYS_SQL = sqltext.naive_utc(NORMALIZED_DELAYS_SQL, sqltext.EVENT_TIMES)
CLASSIFIED_EVENTS_SQL = sqltext.naive_utc(CLASSIFIED_EVENTS_SQL, sqltext.EVENT_TIMES)
DEDUPE_EVENTS_SQL = sqltext.naive_utc(DEDUPE_EVENTS_SQL, sqltext.EVENT_TIMES)
EVENT_JSON_ROUNDTRIP_SQL = sqltext.naive_utc(EVENT_JSON_ROUNDTRIP_SQL, sqltext.EVENT_TIMES[1:])
