"""Dashboard figures kept current from changes: a flight's old row is subtracted
and its new one added, so a refresh does not read the whole table.

``figures`` has one row per airline, airport, delay category and whether the
flight was cancelled, with the number of flights and the sum of their delays.
Its size depends on airlines and airports, not on flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofold.operators.metrics import round1
from aerofold.schema import CANCELLED, DELAY_CATEGORIES, ON_TIME

GROUPS = ["airline", "airport", "delay_category", "cancelled"]


def figures(table: DataFrame, sign: int = 1) -> DataFrame:
    """The figures of a flight table, or what its removal takes away (``sign`` -1)."""
    return (table.groupBy("airline", "airport", "delay_category", (F.col("status") == CANCELLED).alias("cancelled"))
            .agg((sign * F.count(F.lit(1))).alias("flights"), (sign * F.sum("delay_minutes")).alias("delay")))


def changed(known: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``known`` figures after the flights ``before`` became ``after``."""
    rows = known.unionByName(figures(before, -1)).unionByName(figures(after))
    return rows.groupBy(*GROUPS).agg(F.sum("flights").alias("flights"), F.sum("delay").alias("delay")).where("flights > 0")


def _flights(condition) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("flights"))), F.lit(0)).cast("bigint")


def _mean_delay() -> Column:
    flown = ~F.col("cancelled")
    return round1(F.try_divide(F.sum(F.when(flown, F.col("delay"))).cast("double"), F.sum(F.when(flown, F.col("flights"))))).cast("double")


def kpi_summary(known: DataFrame) -> DataFrame:
    """The six headline figures."""
    total, on_time = _flights(F.lit(True)), _flights(F.col("delay_category") == ON_TIME)
    return known.agg(total.alias("total_flights"), _flights(F.col("delay_category").isin(DELAY_CATEGORIES)).alias("delayed_flights"),
                     _flights(F.col("cancelled")).alias("cancelled_flights"), on_time.alias("on_time_flights"),
                     round1(F.try_divide(on_time * 100.0, total)).cast("double").alias("on_time_pct"), _mean_delay().alias("avg_delay"))


def avg_delay_by(known: DataFrame, key: str, with_count: bool = False, limit: int | None = None) -> DataFrame:
    """Mean delay of flown flights per group, worst first, ties by key."""
    out = (known.where("not cancelled").groupBy(key).agg(_mean_delay().alias("avg_delay"), F.sum("flights").alias("flights"))
           .orderBy(F.desc("avg_delay"), F.asc(key)))
    out = out if limit is None else out.limit(limit)
    return out if with_count else out.drop("flights")


def category_distribution(known: DataFrame) -> DataFrame:
    """Flights per delay category, most first, ties by category."""
    return known.groupBy("delay_category").agg(F.sum("flights").alias("flights")).orderBy(F.desc("flights"), F.asc("delay_category"))
