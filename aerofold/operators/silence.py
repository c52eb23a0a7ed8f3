"""Find flights that should have landed but have sent no news since.

Each watched flight is one row: when it is due, its last report before that
time, and whether it was heard from in the grace period after it.  Rows merge by
maxima, so they can be kept from batch to batch and pre-aggregated in every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofold.operators.fold import KEY, STORED_ORDER

GRACE = "INTERVAL 2 HOURS"
NO_REPORT = "CAST(NULL AS STRUCT<seq: BIGINT, status: STRING, heard_at: TIMESTAMP>)"


def _deadline() -> Column:
    return F.col("due") + F.expr(GRACE)


def stored_flights(table: DataFrame) -> DataFrame:
    """Watched rows of stored flights, whose row is their last report until an event arrives."""
    last = F.struct(F.lit(STORED_ORDER).cast("long").alias("seq"), F.col("status"), F.lit(None).cast("timestamp").alias("heard_at"))
    return table.select(KEY, F.col("scheduled_arrival").alias("due"), last.alias("last"), F.lit(False).alias("heard"))


def heard_flights(accepted: DataFrame, due: DataFrame) -> DataFrame:
    """Watched rows of the flights in ``due`` (``flight_id, due``) from accepted events."""
    report = F.struct("seq", "status", F.col("ingested_at").alias("heard_at"))
    return accepted.select(KEY, "seq", "status", "ingested_at").join(due, KEY).select(
        KEY, "due", F.when(F.col("ingested_at") < F.col("due"), report).otherwise(F.expr(NO_REPORT)).alias("last"),
        F.col("ingested_at").between(F.col("due"), _deadline()).alias("heard"))


def merged(rows: DataFrame) -> DataFrame:
    """One watched row per flight."""
    return rows.groupBy(KEY, "due").agg(F.max("last").alias("last"), F.max("heard").alias("heard"))


def still_open(rows: DataFrame, started: Column, now: Column) -> DataFrame:
    """Flights due since the feed ``started`` whose grace period is not over ``now``; a null ``now`` keeps them all."""
    return rows.where((F.col("due") >= started) & F.coalesce(_deadline() >= now, F.lit(True)))


def silent_flights(watched: DataFrame, now: Column) -> DataFrame:
    """``flight_id, scheduled_arrival, last_status, last_heard_at`` of flights whose grace period ended without news.

    Cancelled flights and flights without any report before they were due are left out.
    """
    return watched.where((_deadline() < now) & ~F.col("heard") & (F.col("last.status") != "CANCELLED")).select(
        KEY, F.col("due").alias("scheduled_arrival"), F.col("last.status").alias("last_status"), F.col("last.heard_at").alias("last_heard_at"))
