"""Per-key scans in arrival order that stay balanced when one key is hot.

A window partitioned by flight key alone would send every event of a hot key
(one shuttle flight can carry a large share of the feed) to one task.  These
scans instead cut each key's events into chunks of the arrival order:

1. every event gets ``chunk``, a range of ``seq`` of bounded total row count;
2. a partial-aggregated summary per (key, chunk) carries what the scan needs
   from earlier chunks (its size is keys x chunks, not events);
3. a window over the chunk summaries of each key computes the carry-in;
4. events join their carry-in on (key, chunk) and finish the scan with a
   window partitioned by (key, chunk), which reuses the join's partitioning.

A key's events are thus spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerofold.operators import fold
from aerofold.schema import CANCELLED, MAJOR_DELAY

KEY = "flight_id"


def chunk_width(events: DataFrame, order: str = "seq", rows_per_chunk: int = 200_000,
                min_chunks: int = 64) -> tuple[int, int]:
    """(lowest order value, chunk width) so that chunks hold about
    ``rows_per_chunk`` rows over all keys.  One small aggregate.

    Positions of a partitioned log leave wide gaps between the partitions
    (``partition * 2^40 + offset``), so only the occupied ranges count.
    """
    row = (events.groupBy(F.shiftright(order, 40).alias("log"))
           .agg(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(F.lit(1)).alias("n"))
           .agg(F.min("lo").alias("lo"), F.sum(F.col("hi") - F.col("lo") + 1).alias("span"), F.sum("n").alias("n"))
           .first())
    if row is None or row["lo"] is None:
        return 0, 1
    chunks = max(min_chunks, -(-row["n"] // rows_per_chunk))
    return row["lo"], max(1, -(-row["span"] // chunks))


def with_chunk(events: DataFrame, lo: int, width: int, order: str = "seq") -> DataFrame:
    return events.withColumn("chunk", F.expr(f"({order} - {lo}) div {width}"))


def late_events(accepted: DataFrame, base: DataFrame | None = None,
                rows_per_chunk: int = 200_000, bounds_from: DataFrame | None = None,
                min_chunks: int = 64) -> DataFrame:
    """Accepted events whose event time precedes the greatest event time seen
    before them for the same key (earlier arrivals, and the stored row's
    event_timestamp when ``base`` is given).

    Columns: seq, flight_id, timestamp, prior, behind_minutes (whole minutes,
    rounded down).  ``bounds_from``, a cheaper frame with the same or a wider
    seq range (the raw feed), sizes the chunks without parsing.
    """
    ev = accepted.select(KEY, "seq", "timestamp")
    lo, width = chunk_width(bounds_from if bounds_from is not None else ev, rows_per_chunk=rows_per_chunk,
                            min_chunks=min_chunks)
    ev = with_chunk(ev, lo, width)
    summary = ev.groupBy(KEY, "chunk").agg(F.max("timestamp").alias("cmax"))
    if base is not None:
        # A stored row comes before every event: chunk -1 of its key.
        summary = summary.unionByName(
            base.select(KEY, F.lit(-1).cast("bigint").alias("chunk"),
                        F.col("event_timestamp").alias("cmax")))
    by_key = Window.partitionBy(KEY).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(KEY, "chunk", F.max("cmax").over(by_key).alias("carry"))
    in_chunk = (Window.partitionBy(KEY, "chunk").orderBy("seq")
                .rowsBetween(Window.unboundedPreceding, -1))
    scanned = (ev.join(carry, [KEY, "chunk"], "left")
               .withColumn("prior", F.greatest(F.col("carry"), F.max("timestamp").over(in_chunk))))
    behind = F.floor((F.unix_micros("prior") - F.unix_micros("timestamp")) / F.lit(60_000_000)).cast("bigint")
    return (scanned.where(F.col("prior").isNotNull() & (F.col("timestamp") < F.col("prior")))
            .select("seq", KEY, "timestamp", "prior", behind.alias("behind_minutes")))


def status_transitions(accepted: DataFrame, rows_per_chunk: int = 200_000,
                       bounds_from: DataFrame | None = None, min_chunks: int = 64) -> DataFrame:
    """Counts of status changes between consecutive arrivals of each key.

    Columns: from_status, to_status, transitions.  Equal consecutive
    statuses are not transitions; statuses compare as exact text.
    """
    ev = accepted.select(KEY, "seq", "status")
    lo, width = chunk_width(bounds_from if bounds_from is not None else ev, rows_per_chunk=rows_per_chunk,
                            min_chunks=min_chunks)
    ev = with_chunk(ev, lo, width)
    summary = ev.groupBy(KEY, "chunk").agg(F.max_by("status", "seq").alias("last_status"))
    by_key = Window.partitionBy(KEY).orderBy("chunk")
    carry = summary.select(KEY, "chunk", F.lag("last_status").over(by_key).alias("carry"))
    in_chunk = Window.partitionBy(KEY, "chunk").orderBy("seq")
    pairs = (ev.join(carry, [KEY, "chunk"], "left")
             .withColumn("prev", F.coalesce(F.lag("status").over(in_chunk), F.col("carry"))))
    return (pairs.where(F.col("prev").isNotNull() & (F.col("prev") != F.col("status")))
            .groupBy(F.col("prev").alias("from_status"), F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions"))
            .orderBy("from_status", "to_status"))


def delay_alerts(accepted: DataFrame, before: DataFrame, rows_per_chunk: int = 200_000,
                 bounds_from: DataFrame | None = None, min_chunks: int = 64) -> DataFrame:
    """Accepted events that turn their flight to a major delay or a cancellation.

    ``before`` holds each flight's ``delay_category`` before these events.  An
    event in the category that its flight was in already raises no alert.
    """
    lo, width = chunk_width(bounds_from if bounds_from is not None else accepted.select("seq"),
                            rows_per_chunk=rows_per_chunk, min_chunks=min_chunks)
    events = with_chunk(accepted, lo, width)
    last = (events.groupBy(KEY, "chunk").agg(F.max_by("delay_category", "seq").alias("category"))
            .unionByName(before.select(KEY, F.lit(-1).cast("bigint").alias("chunk"), F.col("delay_category").alias("category"))))
    carry = last.select(KEY, "chunk", F.lag("category").over(Window.partitionBy(KEY).orderBy("chunk")).alias("carry"))
    in_chunk = Window.partitionBy(KEY, "chunk").orderBy("seq")
    return (events.join(carry, [KEY, "chunk"])
            .withColumn("previous_category", F.coalesce(F.lag("delay_category").over(in_chunk), "carry"))
            .where(F.col("delay_category").isin(MAJOR_DELAY, CANCELLED) & ~F.col("delay_category").eqNullSafe(F.col("previous_category")))
            .select("seq", KEY, "flight_number", "origin", "destination", "status", "delay_minutes", "timestamp", "delay_category",
                    "previous_category"))


def opened_versions(accepted: DataFrame, base: DataFrame, rows_per_chunk: int = 200_000,
                    bounds_from: DataFrame | None = None, min_chunks: int = 64) -> DataFrame:
    """Fold rows that open a version of their flight's stored row.

    These are the stored rows, each new flight's first event, and every event
    that changes a replaced column.  ``kept`` holds the columns that the
    flight's first row fixed; ``valid_from`` is null for stored rows.
    Columns: flight_id, chunk, ord, valid_from, kept, repl.
    """
    lo, width = chunk_width(bounds_from if bounds_from is not None else accepted.select("seq"),
                            rows_per_chunk=rows_per_chunk, min_chunks=min_chunks)
    events = with_chunk(fold.events_to_fold_rows(accepted), lo, width, "last_ord")
    rows = (events.withColumn("valid_from", F.col("kept.created_at"))
            .unionByName(fold.table_to_fold_rows(base).withColumn("chunk", F.lit(-1).cast("bigint"))
                         .withColumn("valid_from", F.lit(None).cast("timestamp")))
            .select(KEY, "chunk", F.col("last_ord").alias("ord"), "valid_from", "kept", "repl"))
    by_key = Window.partitionBy(KEY).orderBy("chunk")
    carry = (rows.groupBy(KEY, "chunk")
             .agg(F.min_by("kept", "ord").alias("kept"), F.max_by("repl", "ord").alias("repl"))
             .select(KEY, "chunk", F.first("kept").over(by_key).alias("first_kept"),
                     F.lag("repl").over(by_key).alias("carry")))
    in_chunk = Window.partitionBy(KEY, "chunk").orderBy("ord")
    return (rows.join(carry, [KEY, "chunk"])
            .withColumn("before", F.coalesce(F.lag("repl").over(in_chunk), F.col("carry")))
            .where(~F.col("repl").eqNullSafe(F.col("before")))
            .select(KEY, "chunk", "ord", "valid_from", F.col("first_kept").alias("kept"), "repl"))


def number_versions(opened: DataFrame) -> DataFrame:
    """The stored columns of ``opened_versions`` with version, valid_from and valid_to."""
    by_key = Window.partitionBy(KEY).orderBy("chunk")
    chunks = (opened.groupBy(KEY, "chunk")
              .agg(F.count(F.lit(1)).alias("n"), F.min_by("valid_from", "ord").alias("starts"))
              .select(KEY, "chunk", F.lead("starts").over(by_key).alias("next_starts"),
                      (F.sum("n").over(by_key) - F.col("n")).alias("earlier")))
    in_chunk = Window.partitionBy(KEY, "chunk").orderBy("ord")
    numbered = opened.join(chunks, [KEY, "chunk"]).select(
        KEY, "kept", "repl", (F.col("earlier") + F.row_number().over(in_chunk)).alias("version"), "valid_from",
        F.coalesce(F.lead("valid_from").over(in_chunk), F.col("next_starts")).alias("valid_to"))
    return numbered.selectExpr(*fold.stored_columns(), "version", "valid_from", "valid_to")
