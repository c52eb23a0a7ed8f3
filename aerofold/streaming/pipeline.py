"""Structured Streaming jobs over the flight feed.

The same DataFrame functions as the batch jobs run on every micro-batch:

* :func:`start_classified_sink` appends classified events to a folder;
* :func:`start_upsert_stream` applies each micro-batch to the stored table
  through ``foreachBatch``, all or nothing and idempotent per batch id, so a
  batch replayed after a restart changes nothing;
* :func:`start_state_stream` keeps the keyed fold as a streaming aggregate
  (state that never expires, no watermark: late events are never dropped);
* :func:`start_alert_stream` also raises an alert when a flight turns bad;
* :func:`start_silence_stream` reports flights that are overdue without news;
* :func:`start_logged_upsert_stream` and :func:`start_delete_stream` honour
  operators' deletions, whichever stream is ahead;
* :func:`start_dashboard_stream` refreshes the dashboard results after each
  applied batch, from the flights that changed;
* :func:`preview` prints classified events to the console for a while.

Delivery is at least once; the stored table absorbs replays because a batch
commits by creating its marker, which a replay finds.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid

from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerofold.operators import fold, ingest, metrics, panels, sequence, silence
from aerofold.plans.jobs import apply_feed
from aerofold.schema import MESSAGE_SCHEMA
from aerofold.sources import fs, stored

# Kafka positions become seq as partition * 2**40 + offset: unique, and rising
# with arrival within a partition, which holds every message of a key.
KAFKA_PARTITION_SHIFT = 40


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed messages arriving as Parquet files in a folder, read from the
    earliest file; gaps in seq are irrelevant."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_feed(spark: SparkSession, bootstrap_servers: str, topic: str,
               options: dict | None = None) -> DataFrame:
    """A Kafka topic as the feed, from the earliest offset, tolerating lost
    offsets.  Needs the Spark Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "false"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    seq = F.shiftleft(F.col("partition").cast("bigint"), KAFKA_PARTITION_SHIFT) + F.col("offset")
    return raw.select(seq.alias("seq"), F.col("key").alias("msg_key"),
                      F.col("value").alias("msg_value"), F.col("timestamp").alias("ingested_at"))


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """Name under which a streaming query's increments are stored.

    Batch ids restart with a new checkpoint, so increments are kept apart per
    checkpoint; the qualified path makes two spellings of one checkpoint
    the same stream."""
    return "s" + hashlib.sha1(fs.qualified(spark, checkpoint).encode("utf-8")).hexdigest()[:16]


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_classified_sink(feed: DataFrame, out_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append every classified event of the feed to a Parquet folder.

    The file sink commits each batch in its own log, so after any restart
    the folder holds every classified event exactly once.
    """
    writer = (ingest.classified_events(feed).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start(out_path)


def compact_if_due(spark: SparkSession, location: str, batch_id: int, every: int | None) -> None:
    """Compact the table after every that many batches, or by default once its increments
    hold a set share of its bytes.  If another writer changes the table meanwhile, a later
    batch tries again."""
    if (batch_id + 1) % every if every else not stored.due_for_compaction(spark, location):
        return
    try:
        stored.compact(spark, location)
    except Py4JJavaError as error:
        if "FileAlreadyExists" not in str(error):
            raise


def upsert_batch_function(location: str, stream: str, after_apply=None, compact_every: int | None = None, outputs=None):
    """The ``foreachBatch`` function that applies a micro-batch to the table.

    Empty batches write nothing.  ``outputs(spark, batch_id, accepted_events)``
    may give further tables that are committed with the batch.
    ``after_apply(batch_id, counts)`` runs after the batch is applied and
    before Spark commits its progress.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        more = partial(outputs, spark, batch_id) if outputs else None
        counts = apply_feed(spark, batch, location, stream, batch_id, outputs=more)
        compact_if_due(spark, location, batch_id, compact_every)
        if after_apply is not None:
            after_apply(batch_id, counts)
    return apply


def start_upsert_stream(feed: DataFrame, location: str, checkpoint: str,
                        base: DataFrame | str | None = None, trigger: dict | None = None,
                        after_apply=None, compact_every: int | None = None, outputs=None) -> StreamingQuery:
    """Keep the stored table at ``location`` current from the feed."""
    spark = feed.sparkSession
    stored.ensure_table(spark, location, initial=base)
    fn = upsert_batch_function(location, stream_name(spark, checkpoint), after_apply, compact_every, outputs)
    writer = feed.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_alert_stream(feed: DataFrame, location: str, checkpoint: str, base: DataFrame | str | None = None,
                       trigger: dict | None = None, after_apply=None) -> StreamingQuery:
    """Keep the table current and write an alert for each event that turns its flight to a
    major delay or a cancellation.

    Batches must arrive in feed order, as from a log.  The table is the memory of each flight's last category.  A batch's alerts are
    committed with its changes to the table, so a replayed batch raises none twice,
    and the split into batches makes no difference.  :func:`read_alerts` returns them.
    """
    stream = stream_name(feed.sparkSession, checkpoint)

    def alerts(spark: SparkSession, batch_id: int, events: DataFrame) -> dict[str, DataFrame]:
        before = fold.fold_rows_to_table(stored.read_keys(spark, location, events, {stream: batch_id - 1}))
        return {"alerts": sequence.delay_alerts(events, before)}

    return start_upsert_stream(feed, location, checkpoint, base, trigger, after_apply, outputs=alerts)


def read_alerts(spark: SparkSession, location: str) -> DataFrame | None:
    """Every alert raised so far; None before the first batch."""
    return stored.read_output(spark, location, "alerts")


def start_silence_stream(feed: DataFrame, location: str, checkpoint: str, base: DataFrame | str | None = None,
                         trigger: dict | None = None, after_apply=None) -> StreamingQuery:
    """Keep the table current and report each flight that was due two hours ago and has sent no news since.

    The feed's arrival times are the clock, those of unusable messages included,
    so batches must arrive in feed order.  The flights still watched and the
    clock are committed with each batch, as its reports are: a replayed batch
    reports nothing twice, and the split into batches makes no difference.
    :func:`read_silent` returns the reports.
    """
    spark = feed.sparkSession
    stream = stream_name(spark, checkpoint)
    stored.ensure_table(spark, location, initial=base)

    def apply(batch: DataFrame, batch_id: int) -> None:
        times = batch.agg(F.min("ingested_at").alias("started"), F.max("ingested_at").alias("now"))

        def outputs(spark: SparkSession, batch_id: int, events: DataFrame) -> dict[str, DataFrame]:
            earlier = {stream: batch_id - 1}
            clock = stored.last_output(spark, location, "clock", stream, batch_id)
            micros = lambda rows: rows.select(F.unix_micros("started"), F.unix_micros("now")).first()
            at = lambda value: F.timestamp_micros(F.lit(value).cast("long"))
            (started, now), before = micros(times), None
            if clock is not None:
                started, before = micros(clock)
                now = max(now, before)
            rows = stored.read_keys(spark, location, events, earlier)
            due = fold.merge_fold_rows(rows.unionByName(fold.events_to_fold_rows(events))).select("flight_id", F.col("kept.scheduled_arrival").alias("due"))
            known = (silence.stored_flights(stored.read_current(spark, location, earlier)) if clock is None
                     else stored.last_output(spark, location, "watched", stream, batch_id))
            # A flight whose time was over before this batch has been decided on.
            heard = silence.heard_flights(events, silence.still_open(due, at(started), at(before)))
            watched = silence.merged(silence.still_open(known, at(started), at(before)).unionByName(heard))
            return {"silent": silence.silent_flights(watched, at(now)), "watched": silence.still_open(watched, at(started), at(now)),
                    "clock": spark.range(1).select(at(started).alias("started"), at(now).alias("now"))}

        upsert_batch_function(location, stream, after_apply, outputs=outputs)(batch, batch_id)

    return _trigger(feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), trigger).start()


def read_silent(spark: SparkSession, location: str) -> DataFrame | None:
    """Every flight reported silent so far; None before the first batch."""
    return stored.read_output(spark, location, "silent")


def start_logged_upsert_stream(feed: DataFrame, location: str, checkpoint: str, base: DataFrame | str | None = None,
                               trigger: dict | None = None, after_apply=None) -> StreamingQuery:
    """Keep the table current and keep its accepted events too, so that deletions can be honoured later."""
    return start_upsert_stream(feed, location, checkpoint, base, trigger, after_apply,
                               outputs=lambda spark, batch_id, events: {"events": events})


def start_delete_stream(requests: DataFrame, location: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append operators' delete requests to the table's deletions, each once."""
    deletes = requests.where("request_type = 'delete' and flight_id is not null").select("flight_id", "requested_at")
    writer = deletes.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start(os.path.join(location, "_deletes"))


def read_undeleted(spark: SparkSession, location: str) -> DataFrame:
    """The table of a logged upsert stream after all deletions.

    A deletion removes what was known of the flight when it was requested.
    Events that arrived later make a new flight of it.  Only deleted flights
    are folded again from the logged events, so it does not matter which of
    the two streams is ahead, and neither can bring a deleted flight back.
    """
    table = stored.read_current(spark, location)
    folder = os.path.join(location, "_deletes")
    if not fs.exists(spark, folder):
        return table
    deleted = spark.read.schema("flight_id string, requested_at timestamp").parquet(folder).groupBy("flight_id").agg(F.max("requested_at").alias("deleted_at"))
    kept = table.join(deleted, "flight_id", "left_anti").select(table.columns)
    events = stored.read_output(spark, location, "events")
    if events is None:
        return kept
    later = events.join(deleted, "flight_id").where("ingested_at > deleted_at").select(events.columns)
    return kept.unionByName(fold.current_state(later))


def state_aggregate(feed: DataFrame) -> DataFrame:
    """The keyed fold of accepted events as a streaming aggregate."""
    return fold.merge_fold_rows(fold.events_to_fold_rows(ingest.accepted_events(feed)))


def start_state_stream(feed: DataFrame, location: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Maintain keyed flight state in the query's state store (no expiry, no
    watermark) and write each batch's updated keys to the table at
    ``location`` as an increment."""
    spark = feed.sparkSession
    stored.ensure_table(spark, location)
    stream = stream_name(spark, checkpoint)

    def write(updated: DataFrame, batch_id: int) -> None:
        # Writing evaluates the batch once; an increment without rows changes nothing.
        stored.apply_batch(updated.sparkSession, location, stream, batch_id, updated)
        compact_if_due(updated.sparkSession, location, batch_id, None)

    writer = (state_aggregate(feed).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


# Panels from the figures that each batch changes, and panels read from the table itself.
FIGURE_PANELS = {
    "kpi_summary": panels.kpi_summary,
    "avg_delay_by_airline": lambda f: panels.avg_delay_by(f, "airline"),
    "avg_delay_by_airport": lambda f: panels.avg_delay_by(f, "airport"),
    "category_distribution": panels.category_distribution,
    "top_delayed_airports": lambda f: panels.avg_delay_by(f, "airport", with_count=True, limit=10),
}
TABLE_PANELS = {
    "delay_trend": lambda t, rng: metrics.delay_trend(t, *rng),
    "recent_flights": lambda t, rng: metrics.recent_flights(t),
}


def figure_changes(location: str, stream: str):
    """The output of an upsert stream that keeps the dashboard figures current.

    A batch reads only the flights it changes.  The whole table is counted once,
    for the stream's first batch, so no other job may write to it meanwhile.
    """
    def outputs(spark: SparkSession, batch_id: int, events: DataFrame) -> dict[str, DataFrame]:
        earlier = {stream: batch_id - 1}
        rows = stored.read_keys(spark, location, events, earlier)
        after = fold.merge_fold_rows(rows.unionByName(fold.events_to_fold_rows(events)))
        known = stored.last_output(spark, location, "figures", stream, batch_id)
        if known is None:
            known = panels.figures(stored.read_current(spark, location, earlier))
        return {"figures": panels.changed(known, fold.fold_rows_to_table(rows), fold.fold_rows_to_table(after)).repartition(1)}
    return outputs


def refresh_dashboard(spark: SparkSession, location: str, results: str, stream: str, batch_id: int,
                      trend_range: tuple = (None, None)) -> str:
    """Publish every dashboard panel as of a batch together under ``results``; returns the folder written.

    Headline figures, averages and categories come from the figures that the
    batch left.  The trend and the recent flights read a few columns of the table.
    Panels are written to a fresh folder and published by creating a marker,
    so readers never see a half-refreshed dashboard.
    """
    marker = os.path.join(results, "_published", f"{batch_id:012d}.json")
    if fs.exists(spark, marker):
        return json.loads(fs.read_text(spark, marker))["folder"]
    known, table = stored.last_output(spark, location, "figures", stream, batch_id + 1), stored.read_current(spark, location)
    folder = os.path.join(results, f"{batch_id:012d}-{uuid.uuid4().hex[:8]}")
    made = {**{name: panel(known) for name, panel in FIGURE_PANELS.items()},
            **{name: panel(table, trend_range) for name, panel in TABLE_PANELS.items()}}
    for name, rows in made.items():
        rows.write.mode("errorifexists").parquet(os.path.join(folder, name))
    fs.create_text(spark, marker, json.dumps({"folder": folder}))
    return folder


def published_panels(spark: SparkSession, results: str) -> dict[int, str]:
    """{batch_id: folder} of every published dashboard refresh."""
    root = os.path.join(results, "_published")
    return {int(n.split(".")[0]): json.loads(fs.read_text(spark, os.path.join(root, n)))["folder"]
            for n in fs.list_files(spark, root) if n.endswith(".json")}


def latest_panel(spark: SparkSession, results: str, panel: str) -> DataFrame:
    """The most recently published result of a dashboard panel."""
    marks = [n for n in fs.list_files(spark, os.path.join(results, "_published")) if n.endswith(".json")]
    if not marks:
        raise FileNotFoundError(f"no published dashboard under {results}")
    folder = json.loads(fs.read_text(spark, os.path.join(results, "_published", max(marks))))["folder"]
    return spark.read.parquet(os.path.join(folder, panel))


def start_dashboard_stream(feed: DataFrame, location: str, checkpoint: str, results: str,
                           trend_range: tuple = (None, None), base: DataFrame | str | None = None,
                           trigger: dict | None = None, every: int = 1) -> StreamingQuery:
    """Apply each micro-batch to the stored table, then refresh the dashboard
    (every ``every`` applied batches) from the flights that changed.  The trend covers
    ``trend_range`` (start, end), by default the six hours up to the refresh."""
    spark = feed.sparkSession
    stream = stream_name(spark, checkpoint)

    def after_apply(batch_id: int, counts: dict) -> None:
        if batch_id % every == 0:
            refresh_dashboard(spark, location, results, stream, batch_id, trend_range)

    return start_upsert_stream(feed, location, checkpoint, base, trigger, after_apply, outputs=figure_changes(location, stream))


def preview(feed: DataFrame, checkpoint: str, seconds: float = 20.0) -> None:
    """Test mode: print every classified event, untruncated, for ``seconds``.

    Rows come to the driver one partition at a time."""
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}", *batch.columns, sep=" | ")
        for row in batch.toLocalIterator():
            print(*row, sep=" | ")

    query = (ingest.classified_events(feed).writeStream.foreachBatch(show)
             .option("checkpointLocation", checkpoint).start())
    try:
        query.awaitTermination(seconds)
    finally:
        query.stop()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded (available-now) query and surface its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
