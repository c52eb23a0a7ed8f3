"""Feed ingest: parse, validate, clamp, classify and check stored-table rules.

Every function maps a DataFrame to a DataFrame with narrow, per-row built-in
expressions, so the same code serves batch tables and streaming micro-batches,
and none of it shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofold.functions.classify import clamp_delay, clamp_delay_sql, delay_category, delay_category_sql
from aerofold.functions.constraints import broken_rules, broken_rules_sql
from aerofold.functions.parse import body_text, event_of, parse_envelope
from aerofold.schema import EVENT_LENGTH_RULES, EVENT_NAMES, EVENT_NULL_RULES, REQUIRED_FIELDS

PARSED_COLUMNS = ["seq", "ingested_at", *EVENT_NAMES]
CLASSIFIED_COLUMNS = [*PARSED_COLUMNS, "delay_category"]


def parse_bodies(messages: DataFrame, *keep: str) -> DataFrame:
    """Columns ``keep`` and ``event``, the parsed body as a struct; null if it is not one JSON object.

    The parsed text is expanded through a generator so that it is parsed once
    per row even when later filters read several fields.
    """
    return (messages
            .select(*keep, F.inline(F.array(parse_envelope(body_text(F.col("msg_value"))))).alias("bodies"))
            .select(*keep, event_of(F.col("bodies")).alias("event")))


def parse_events(messages: DataFrame) -> DataFrame:
    """One row per message: seq, ingested_at and the 14 parsed event fields."""
    return parse_bodies(messages, "seq", "ingested_at").select("seq", "ingested_at", "event.*").select(*PARSED_COLUMNS)


def has_required(df: DataFrame) -> DataFrame:
    """Rows that carry every required field (empty strings pass)."""
    return df.where(" AND ".join(f"`{c}` IS NOT NULL" for c in REQUIRED_FIELDS))


def valid_events(messages: DataFrame) -> DataFrame:
    """Parsed events carrying every required field."""
    return has_required(parse_events(messages))


def normalize_delays(events: DataFrame) -> DataFrame:
    """Clamp a null or negative delay to 0."""
    return events.withColumn("delay_minutes", clamp_delay(F.col("delay_minutes")))


def classify(events: DataFrame) -> DataFrame:
    """Add delay_category by the status and delay rules."""
    return events.withColumn("delay_category",
                             delay_category(F.col("status"), F.col("delay_minutes")))


def classified_events(messages: DataFrame) -> DataFrame:
    """Valid events with clamped delays and a delay category (one projection)."""
    clamped = clamp_delay_sql()
    cols = [f"{clamped} AS delay_minutes" if c == "delay_minutes" else f"`{c}`" for c in PARSED_COLUMNS]
    return valid_events(messages).selectExpr(
        *cols, f"{delay_category_sql(delay_sql=clamped)} AS delay_category")


def classify_alone(messages: DataFrame) -> DataFrame:
    """The classification on every parsed message, without filter or clamp."""
    return (parse_events(messages)
            .select("seq", "status", "delay_minutes",
                    delay_category(F.col("status"), F.col("delay_minutes")).alias("delay_category")))


def with_reasons(classified: DataFrame) -> DataFrame:
    """Classified events with ``reasons``, the stored-table rules each breaks."""
    return classified.withColumn("reasons", broken_rules(EVENT_NULL_RULES, EVENT_LENGTH_RULES))


def split_by_rules(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, violations): events that fit the stored table, and the others
    with seq, flight_id and the list of broken rules."""
    checked = with_reasons(classified)
    accepted = checked.where(F.size("reasons") == 0).drop("reasons")
    violations = checked.where(F.size("reasons") > 0).select("seq", "flight_id", "reasons")
    return accepted, violations


def repair_events(rejected: DataFrame, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repaired, unrepaired) of classified events with ``reasons``.

    An event that lacks only its airline or airport takes the airline of its
    flight's row in ``table`` and its own origin as airport.  Without such a
    row, or with any other broken rule, it stays as it is.
    """
    known = table.select("flight_id", F.col("airline").alias("known_airline"))
    filled = (rejected.join(known, "flight_id", "left")
              .withColumn("known_airline", F.coalesce("airline", "known_airline"))
              .withColumn("repairable", F.col("known_airline").isNotNull() & (F.size(F.array_except(
                  "reasons", F.array(F.lit("airline_null"), F.lit("airport_null")))) == 0)))
    repaired = (filled.where("repairable").withColumn("airline", F.col("known_airline"))
                .withColumn("airport", F.coalesce("airport", "origin")))
    return (repaired.select([c for c in rejected.columns if c != "reasons"]),
            filled.where("not repairable").select("seq", "flight_id", "reasons"))


def accepted_events(messages: DataFrame) -> DataFrame:
    """Classified events that break no stored-table rule."""
    rules = broken_rules_sql(EVENT_NULL_RULES, EVENT_LENGTH_RULES)
    return classified_events(messages).where(f"size({rules}) = 0")


def constraint_violations(messages: DataFrame) -> DataFrame:
    """Classified events that break a stored-table rule, with every broken rule."""
    return split_by_rules(classified_events(messages))[1]


def ingest_outcomes(messages: DataFrame) -> DataFrame:
    """Every message with its ingest outcome and the required fields it lacks.

    outcome is ``null_body``, ``malformed``, ``missing_required``, ``rejected``
    or ``accepted``; ``missing`` lists absent required fields in rule order and
    is empty for null and malformed bodies; ``reasons`` lists broken table rules.
    """
    base = parse_bodies(messages, "seq", "msg_value").select(
        "seq", "msg_value", F.col("event").isNotNull().alias("_obj"), "event.*")
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS]))
    clamped = clamp_delay(F.col("delay_minutes"))
    reasons = broken_rules(EVENT_NULL_RULES, EVENT_LENGTH_RULES)
    empty = F.array().cast("array<string>")
    return (base
            .withColumn("missing", F.when(F.col("msg_value").isNull() | ~F.col("_obj"), empty).otherwise(missing))
            .withColumn("delay_minutes", clamped)
            .withColumn("reasons", reasons)
            .withColumn("outcome",
                        F.when(F.col("msg_value").isNull(), F.lit("null_body"))
                        .when(~F.col("_obj"), F.lit("malformed"))
                        .when(F.size("missing") > 0, F.lit("missing_required"))
                        .when(F.size("reasons") > 0, F.lit("rejected"))
                        .otherwise(F.lit("accepted")))
            .select("seq", "outcome", "missing", "reasons"))


def dropped_messages(messages: DataFrame) -> DataFrame:
    """Messages that parsing and validation drop: seq, reason, missing fields."""
    return (ingest_outcomes(messages)
            .where(F.col("outcome").isin("null_body", "malformed", "missing_required"))
            .select("seq", F.col("outcome").alias("reason"), "missing"))


OUTCOMES = ["null_body", "malformed", "missing_required", "rejected", "accepted"]


def ingest_quality_summary(messages: DataFrame) -> DataFrame:
    """Messages per ingest outcome, all five outcomes present, zeros included.

    One pass of conditional counts in a single global aggregate (partial
    counts per task, one tiny final merge), then unpivoted to rows.
    """
    o = ingest_outcomes(messages)
    counts = o.agg(*[F.count_if(F.col("outcome") == k).alias(k) for k in OUTCOMES])
    stacked = F.expr("stack({}, {})".format(
        len(OUTCOMES), ", ".join(f"'{k}', `{k}`" for k in OUTCOMES)))
    return counts.select(stacked.alias("outcome", "messages")).select(
        "outcome", F.col("messages").cast("bigint").alias("messages"))


def quarantine_summary(violations: DataFrame) -> DataFrame:
    """Violating events per broken rule code."""
    return (violations.select(F.explode("reasons").alias("reason"))
            .groupBy("reason").agg(F.count("*").alias("events")))
