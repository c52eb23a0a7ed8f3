"""Category counts of the stored table at the end of each day of the feed.

Folding the table once per day would cost days x events.  Instead:

* per (key, day of ingest) the greatest-seq accepted event is found with a
  partial aggregate (a hot key becomes one row per task and day);
* per key, a running maximum over days gives the category held at the end
  of each day, and consecutive change days give the interval in which it
  held (windows over at most days + 1 rows per key);
* each interval adds +1 on its first day and -1 after its last, and a running
  sum of these per category, expanded over the days between changes, gives
  the count for every day.  The day x category result is tiny.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerofold.functions.timeutil import utc_date

KEY = "flight_id"


def daily_category_counts(base: DataFrame, accepted: DataFrame,
                          first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Rows (day, delay_category, flights) for every day from first_day to
    last_day, counting the stored table as it stood at the end of that day."""
    start, end = F.lit(first_day), F.lit(last_day)
    changes = (accepted.groupBy(KEY, utc_date(F.col("ingested_at")).alias("day"))
               .agg(F.max(F.struct(F.col("seq").alias("seq"), F.col("delay_category").alias("cat"))).alias("last")))
    # Stored rows hold from before any event day and lose to every event.
    before = F.make_date(F.lit(1), F.lit(1), F.lit(1))
    stored = base.select(KEY, before.alias("day"),
                         F.struct(F.lit(-(2 ** 63)).cast("bigint").alias("seq"),
                                  F.col("delay_category").alias("cat")).alias("last"))
    # At the end of a day a key holds the category of its greatest seq so
    # far, which need not be that day's own last event.
    by_key = Window.partitionBy(KEY).orderBy("day")
    points = (stored.unionByName(changes)
              .withColumn("cat", F.max("last").over(by_key.rowsBetween(Window.unboundedPreceding, 0))["cat"]))
    nxt = F.lead("day").over(by_key)
    spans = (points.withColumn("until", nxt)
             .select("cat", F.greatest(F.col("day"), start).alias("s"),
                     F.coalesce(F.col("until"), F.date_add(end, 1)).alias("e"))
             .where(F.col("s") < F.col("e")))
    deltas = (spans.select("cat", F.col("s").alias("day"), F.lit(1).alias("d"))
              .unionByName(spans.where(F.col("e") <= end)
                           .select("cat", F.col("e").alias("day"), F.lit(-1).alias("d")))
              .groupBy("cat", "day").agg(F.sum("d").alias("d")))
    per_cat = Window.partitionBy("cat").orderBy("day")
    levels = (deltas.withColumn("flights", F.sum("d").over(per_cat.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("next_day", F.lead("day").over(per_cat)))
    last = F.coalesce(F.date_sub(F.col("next_day"), 1), end)
    return (levels.where(F.col("flights") > 0)
            .select(F.explode(F.sequence(F.col("day"), last)).alias("day"),
                    F.col("cat").alias("delay_category"), F.col("flights").cast("bigint"))
            .orderBy("day", "delay_category"))
