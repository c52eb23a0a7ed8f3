"""Questions about flights in the order of the timetable: what departs next after
a late arrival, and when an airport was disrupted.

A busy airport can hold a large share of all flights, so no window spans all of
an airport's rows.  Rows are scanned per airport and day, and one summary row per
airport and day carries in what the scan needs from the other days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerofold.functions.timeutil import utc_date
from aerofold.schema import CANCELLED, MAJOR_DELAY


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(60_000_000)).cast("bigint")


def _with_nearest(rows: DataFrame, out: str, value: str, keys: list[str], order: list[Column], later: bool) -> DataFrame:
    """Add ``out``: the nearest non-null ``value`` after each row (``later``) or before it.

    ``value`` must sort like the rows, and ``order`` runs towards the row.
    """
    earlier = (Window.unboundedPreceding, -1)
    in_day = Window.partitionBy(*keys, "day").orderBy(*order).rowsBetween(*earlier)
    over_days = Window.partitionBy(*keys).orderBy(F.desc("day") if later else F.asc("day")).rowsBetween(*earlier)
    carry = (rows.groupBy(*keys, "day").agg((F.min(value) if later else F.max(value)).alias("of_day"))
             .select(*keys, "day", F.last("of_day", ignorenulls=True).over(over_days).alias("carried")))
    return (rows.join(carry, [*keys, "day"])
            .withColumn(out, F.coalesce(F.last(value, ignorenulls=True).over(in_day), "carried")).drop("carried"))


def next_departures(table: DataFrame) -> DataFrame:
    """Each late arrival with its airline's next departure from the airport it reached.

    The next departure is scheduled at or after the arrival was; of several the
    least flight_id counts.  ``slack_minutes`` runs from the actual arrival and
    is negative when the flight came too late for it.
    """
    flight = F.struct("scheduled_departure", "flight_id", "delay_category")
    none = F.lit(None)
    departures = table.where("scheduled_departure is not null").select(
        "airline", F.col("origin").alias("airport"), F.col("scheduled_departure").alias("time"), F.lit(1).alias("kind"), "flight_id",
        flight.alias("departure"), none.cast("timestamp").alias("actual_arrival"), (F.col("origin") == F.col("destination")).alias("returns"))
    late = table.where(f"actual_arrival > scheduled_arrival and status not in ('{CANCELLED}', 'DIVERTED')").select(
        "airline", F.col("destination").alias("airport"), F.col("scheduled_arrival").alias("time"), F.lit(0).alias("kind"), "flight_id",
        none.cast(departures.schema["departure"].dataType).alias("departure"), "actual_arrival", F.lit(False).alias("returns"))
    rows = departures.union(late).withColumn("day", utc_date(F.col("time")))
    rows = _with_nearest(rows, "next", "departure", ["airline", "airport"], [F.desc("time"), F.desc("kind"), F.desc("flight_id")], later=True)
    # A round trip can be the next departure after its own arrival; then the one after it counts.
    after_itself = rows.where("kind = 1 and returns").select("flight_id", F.col("next").alias("after_itself"))
    found = (rows.where("kind = 0").join(after_itself, "flight_id", "left")
             .withColumn("next", F.when(F.col("next.flight_id") == F.col("flight_id"), F.col("after_itself")).otherwise(F.col("next"))))
    return found.select("flight_id", "airline", "airport", "actual_arrival", F.col("next.flight_id").alias("next_flight_id"),
                        F.col("next.scheduled_departure").alias("next_scheduled_departure"),
                        F.col("next.delay_category").alias("next_category"),
                        minutes_between(F.col("actual_arrival"), F.col("next.scheduled_departure")).alias("slack_minutes"))


def disruption_episodes(table: DataFrame, within_minutes: int = 60) -> DataFrame:
    """Spells of major delays and cancellations at each origin.

    A disrupted flight continues the spell of the one before it if scheduled at
    most ``within_minutes`` later.  ``departures`` counts all flights scheduled
    from the spell's first to its last disrupted one, both included.
    """
    disrupted = F.col("delay_category").isin(MAJOR_DELAY, CANCELLED)
    times = (table.where("scheduled_departure is not null").groupBy("origin", F.col("scheduled_departure").alias("time"))
             .agg(F.count(F.lit(1)).alias("departures"), F.count_if(disrupted).alias("disrupted"),
                  F.count_if(F.col("delay_category") == CANCELLED).alias("cancelled"))
             .withColumns({"day": utc_date(F.col("time")), "hit": F.when(F.col("disrupted") > 0, F.col("time"))}))
    rows = _with_nearest(times, "before", "hit", ["origin"], [F.asc("time")], later=False)
    rows = _with_nearest(rows, "after", "hit", ["origin"], [F.desc("time")], later=True)
    near = lambda start, end: F.unix_micros(end) - F.unix_micros(start) <= within_minutes * 60_000_000
    hit = F.col("hit").isNotNull()
    continues = F.coalesce(near("before", "time"), F.lit(False))
    rows = (rows.where(hit | near("before", "after"))
            .withColumn("start", F.when(hit & ~continues, F.col("time"))))
    # Spells within a day first; one that runs over midnight is joined to its start afterwards.
    in_day = Window.partitionBy("origin", "day").orderBy("time")
    parts = (rows.withColumn("start", F.last("start", ignorenulls=True).over(in_day)).groupBy("origin", "day", "start")
             .agg(F.max("hit").alias("ended_at"), *(F.sum(c).alias(c) for c in ("disrupted", "cancelled", "departures"))))
    over_days = Window.partitionBy("origin").orderBy("day", F.asc_nulls_first("start"))
    return (parts.withColumn("started_at", F.last("start", ignorenulls=True).over(over_days)).groupBy("origin", "started_at")
            .agg(F.max("ended_at").alias("ended_at"), *(F.sum(c).alias(c) for c in ("disrupted", "cancelled", "departures"))))
