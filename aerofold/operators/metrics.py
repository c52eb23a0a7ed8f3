"""Punctuality metrics over the current flight table.

Every metric is computed from current state (one row per flight), never from
events, so an updated flight leaves its old category and minute.  Each is a
single aggregate: partial counts and sums per task, one small exchange, and a
final merge; the global ones have no exchange of rows at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofold.functions.classify import is_flown
from aerofold.functions.timeutil import utc_date, utc_lit, utc_minute
from aerofold.schema import CANCELLED, DELAY_CATEGORIES, ON_TIME

KPI_COLUMNS = ["total_flights", "delayed_flights", "cancelled_flights",
               "on_time_flights", "on_time_pct", "avg_delay"]


def round1(x: Column) -> Column:
    """Half-up rounding to one decimal."""
    return F.round(x, 1)


def flown_delay() -> Column:
    """delay_minutes of flights that count in averages, null for cancelled ones."""
    return F.when(is_flown(F.col("status")), F.col("delay_minutes"))


def kpi_exprs() -> list[Column]:
    """The six headline figures as aggregate expressions over one scan."""
    on_time = f"count_if(delay_category = '{ON_TIME}')"
    delayed = ", ".join(f"'{c}'" for c in DELAY_CATEGORIES)
    return [F.expr(e) for e in (
        "CAST(count(1) AS BIGINT) AS total_flights",
        f"CAST(count_if(delay_category IN ({delayed})) AS BIGINT) AS delayed_flights",
        f"CAST(count_if(status = '{CANCELLED}') AS BIGINT) AS cancelled_flights",
        f"CAST({on_time} AS BIGINT) AS on_time_flights",
        f"CAST(round(try_divide({on_time} * 100.0, count(1)), 1) AS DOUBLE) AS on_time_pct",
        f"CAST(round(avg(CASE WHEN status IS NULL OR status != '{CANCELLED}' THEN delay_minutes END), 1) "
        "AS DOUBLE) AS avg_delay",
    )]


def kpi_summary(table: DataFrame) -> DataFrame:
    """One row with the six headline figures from one consistent table state."""
    return table.agg(*kpi_exprs())


def kpi(table: DataFrame, name: str) -> DataFrame:
    """One headline figure on its own."""
    return kpi_summary(table).select(name)


def avg_delay_by(table: DataFrame, *keys: str, with_count: bool = False,
                 limit: int | None = None) -> DataFrame:
    """Mean delay of flown flights per group, rounded, worst first, ties by key."""
    aggs = [round1(F.avg("delay_minutes")).alias("avg_delay")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("flights"))
    out = (table.where(is_flown(F.col("status")))
           .groupBy(*keys).agg(*aggs)
           .orderBy(F.desc("avg_delay"), *[F.asc(k) for k in keys]))
    if limit is not None:
        out = out.limit(limit)
    if with_count:
        out = out.select(*keys, "avg_delay", "flights")
    return out


def category_distribution(table: DataFrame) -> DataFrame:
    """Flights per delay category, most first, ties by category."""
    return (table.groupBy("delay_category").agg(F.count(F.lit(1)).alias("flights"))
            .orderBy(F.desc("flights"), F.asc("delay_category")))


def delay_trend(table: DataFrame, start: str | dt.datetime | None = None,
                end: str | dt.datetime | None = None) -> DataFrame:
    """Unrounded mean delay of flown flights per UTC minute of event time.

    Both ends of the range are included; empty minutes have no row.  Without
    a range it covers the six hours up to now.  The range filter is a plain
    comparison, so it reaches a Parquet scan of a stored table as a pushed
    filter.
    """
    hi = utc_lit(end) if end is not None else F.current_timestamp()
    lo = utc_lit(start) if start is not None else hi - F.expr("INTERVAL 6 HOURS")
    return (table.where(is_flown(F.col("status"))
                        & (F.col("event_timestamp") >= lo) & (F.col("event_timestamp") <= hi))
            .groupBy(utc_minute(F.col("event_timestamp")).alias("time"))
            .agg(F.avg("delay_minutes").cast("double").alias("avg_delay"))
            .orderBy("time"))


def recent_flights(table: DataFrame, n: int = 15) -> DataFrame:
    """The n flights whose latest applied event is newest (a top-k, not a sort)."""
    return (table.orderBy(F.desc("event_timestamp"), F.asc("flight_id")).limit(n)
            .select("flight_number", "airline", "origin", "destination", "status",
                    "delay_minutes", "delay_category", "event_timestamp"))


def newest_flights(table: DataFrame, n: int = 5) -> DataFrame:
    """The n most recently inserted flights."""
    return (table.orderBy(F.desc("created_at"), F.asc("flight_id")).limit(n)
            .select("flight_id", "status", "delay_category"))


def on_time_pct_by_airline(table: DataFrame) -> DataFrame:
    """Flights and on-time percentage per airline, cancelled flights included."""
    on_time = F.count_if(F.col("delay_category") == F.lit(ON_TIME))
    total = F.count(F.lit(1))
    return (table.groupBy("airline")
            .agg(total.cast("bigint").alias("flights"),
                 round1(on_time * F.lit(100.0) / total).cast("double").alias("on_time_pct"))
            .orderBy("airline"))


def avg_delay_by_airline_airport(table: DataFrame) -> DataFrame:
    """Flown flights and their mean delay per (airline, airport)."""
    return (table.where(is_flown(F.col("status")))
            .groupBy("airline", "airport")
            .agg(F.count(F.lit(1)).alias("flights"), round1(F.avg("delay_minutes")).alias("avg_delay"))
            .orderBy("airline", "airport"))


def route_delay_summary(table: DataFrame) -> DataFrame:
    """Per route: flights, cancellations and mean delay of the others."""
    return (table.groupBy("origin", "destination")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(F.col("status") == F.lit(CANCELLED)).cast("bigint").alias("cancelled"),
                 round1(F.avg(flown_delay())).alias("avg_delay"))
            .orderBy("origin", "destination"))


def daily_kpi_series(table: DataFrame) -> DataFrame:
    """The six headline figures per UTC date of the latest applied event."""
    return (table.groupBy(utc_date(F.col("event_timestamp")).alias("day"))
            .agg(*kpi_exprs()).orderBy("day"))


def daily_delay_by_airline(table: DataFrame) -> DataFrame:
    """Flown flights and mean delay per scheduled departure day (UTC) and airline."""
    return (table.where(is_flown(F.col("status")) & F.col("scheduled_departure").isNotNull())
            .groupBy(utc_date(F.col("scheduled_departure")).alias("day"), "airline")
            .agg(F.count(F.lit(1)).alias("flights"), round1(F.avg("delay_minutes")).alias("avg_delay"))
            .orderBy("day", "airline"))


def delay_by_weather(table: DataFrame) -> DataFrame:
    """Per weather condition of the latest applied event (null is its own
    group): flown flights, their mean delay, and the share of them in a
    delay category, as a percentage."""
    delayed = F.count_if(F.col("delay_category").isin(*DELAY_CATEGORIES))
    total = F.count(F.lit(1))
    return (table.where(is_flown(F.col("status")))
            .groupBy("weather_condition")
            .agg(total.cast("bigint").alias("flights"),
                 round1(F.avg("delay_minutes")).cast("double").alias("avg_delay"),
                 round1(delayed * F.lit(100.0) / total).cast("double").alias("delayed_pct"))
            .orderBy(F.desc("avg_delay"), F.asc_nulls_first("weather_condition")))


def ingest_lag_by_day(events: DataFrame, late_minutes: int = 60) -> DataFrame:
    """Feed freshness per UTC day of ingest: events, events ingested more than
    ``late_minutes`` after their event time, and the greatest and mean lag in
    whole minutes (the mean rounded half up to one decimal)."""
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("timestamp")
    lag_min = F.floor(lag_us / F.lit(60_000_000)).cast("bigint")
    return (events.select(utc_date(F.col("ingested_at")).alias("day"), lag_us.alias("lag_us"),
                          lag_min.alias("lag_min"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("lag_us") > F.lit(late_minutes * 60_000_000)).cast("bigint").alias("late_events"),
                 F.max("lag_min").alias("max_lag_minutes"),
                 round1(F.avg("lag_min")).cast("double").alias("avg_lag_minutes"))
            .orderBy("day"))


def hourly_delay_profile(table: DataFrame) -> DataFrame:
    """Per airport and UTC hour of day of scheduled departure, over flown
    flights with a schedule: flights and their mean delay (rounded)."""
    hour = F.floor(F.pmod(F.unix_micros("scheduled_departure"), F.lit(86_400_000_000)) / F.lit(3_600_000_000))
    return (table.where(is_flown(F.col("status")) & F.col("scheduled_departure").isNotNull())
            .groupBy("airport", hour.cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("flights"), round1(F.avg("delay_minutes")).cast("double").alias("avg_delay"))
            .orderBy("airport", "hour"))
