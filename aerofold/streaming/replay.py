"""Replay a data folder's recorded feed through the streaming jobs.

The recorded feed may be a single file, which a file stream reads as one
micro-batch.  So it is first laid out as a landing folder of many files cut by
arrival position, and then streamed in a few batches of consecutive files.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import StreamingQueryException

from aerofold.operators import ingest, metrics
from aerofold.schema import KEY_REQUEST_SCHEMA, MESSAGE_SCHEMA
from aerofold.plans import dashboard, jobs
from aerofold.plans import ingest as ingest_plans
from aerofold.plans import state as state_plans
from aerofold.session import new_work_dir
from aerofold.sources import catalog, fs, stored
from aerofold.streaming import pipeline

BATCHES = 6
FILE_ROWS = 250_000  # of a staged file at most, about: one task sorts and writes it, and one parses it
TREND_RANGE = ("2026-04-14T18:00:00+00:00", "2026-04-15T00:00:00+00:00")


def files_for(rows: DataFrame, batches: int) -> int:
    """Files to stage ``rows`` in, so that each of ``batches`` micro-batches keeps every core busy
    and no file grows with the table."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return batches * max(cores, -(-rows.count() // (batches * FILE_ROWS)))


def stage(rows: DataFrame, order: str, work: str, files: int | None = None, batches: int = BATCHES) -> str:
    """Write rows as Parquet files of consecutive ranges of ``order``, to be streamed in that order.

    There are ``files`` files, by default as many as ``batches`` micro-batches need (see :func:`files_for`)."""
    landing = os.path.join(work, f"landing-{order}")
    files = files or files_for(rows, batches)
    rows.repartitionByRange(files, order).sortWithinPartitions(order).write.parquet(landing)
    parts = staged_files(rows.sparkSession, landing)
    for place, name in enumerate(parts):
        fs.set_modified(rows.sparkSession, os.path.join(landing, name), 1000 * (int(time.time()) - len(parts) + place))
    return landing


def staged_files(spark: SparkSession, landing: str) -> list[str]:
    return sorted(name for name in fs.list_files(spark, landing) if name.startswith("part-"))


def files_per_batch(spark: SparkSession, landing: str, batches: int = BATCHES) -> int:
    """Files that each of about ``batches`` micro-batches takes from a landing folder."""
    return max(1, -(-len(staged_files(spark, landing)) // batches))


def stage_feed(spark: SparkSession, data_dir: str, work: str, files: int | None = None) -> str:
    """Write the feed as Parquet files of consecutive seq ranges."""
    return stage(catalog.messages(spark, data_dir, balance=False), "seq", work, files)


def staged_stream(spark: SparkSession, landing: str) -> DataFrame:
    """The staged feed as a stream of about ``BATCHES`` micro-batches."""
    return pipeline.feed_stream(spark, landing, max_files_per_trigger=files_per_batch(spark, landing))


class StopAfterApply(Exception):
    """Raised to stop a streaming run after a batch was applied but before
    Spark committed its progress."""


def stream_classified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-classified")
    feed = staged_stream(spark, stage_feed(spark, data_dir, work))
    out = os.path.join(work, "classified")
    pipeline.run_to_end(pipeline.start_classified_sink(feed, out, os.path.join(work, "ckpt")))
    return spark.read.parquet(out)


def stream_upsert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-upsert")
    feed = staged_stream(spark, stage_feed(spark, data_dir, work))
    location = os.path.join(work, "flights")
    query = pipeline.start_upsert_stream(feed, location, os.path.join(work, "ckpt"),
                                         base=jobs.base_path(data_dir))
    pipeline.run_to_end(query)
    return stored.read_current(spark, location)


def run_with_stops(start, stops: tuple = (1, 3)) -> None:
    """Run ``start(after_apply)`` to its end, stopping it after each batch in ``stops`` was
    applied but before its progress was committed, and restarting it from its checkpoint."""
    for stop_at in (*stops, None):
        def after_apply(batch_id: int, counts: dict, stop_at=stop_at) -> None:
            if batch_id == stop_at:
                raise StopAfterApply(f"stopped after applying batch {batch_id}")
        try:
            start(after_apply).awaitTermination()
        except StreamingQueryException as exc:
            if stop_at is None or "stopped after applying batch" not in str(exc):
                raise


def stream_restart_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the upsert stream, stopping it twice right after a batch was
    applied and before its progress was committed, restarting each time from
    the same checkpoint."""
    work = new_work_dir(spark, "stream-restart")
    landing, location = stage_feed(spark, data_dir, work), os.path.join(work, "flights")
    run_with_stops(lambda after_apply: pipeline.start_upsert_stream(
        staged_stream(spark, landing), location, os.path.join(work, "ckpt"),
        base=jobs.base_path(data_dir), after_apply=after_apply))
    return stored.read_current(spark, location)


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for flights that turn to a major delay or a cancellation, across two restarts."""
    work = new_work_dir(spark, "stream-alerts")
    landing, location = stage_feed(spark, data_dir, work), os.path.join(work, "flights")
    run_with_stops(lambda after_apply: pipeline.start_alert_stream(
        staged_stream(spark, landing), location, os.path.join(work, "ckpt"),
        base=jobs.base_path(data_dir), after_apply=after_apply))
    return pipeline.read_alerts(spark, location)


def stream_silent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that should have landed but sent no news for two hours, reported across two restarts."""
    work = new_work_dir(spark, "stream-silent")
    landing, location = stage_feed(spark, data_dir, work), os.path.join(work, "flights")
    run_with_stops(lambda after_apply: pipeline.start_silence_stream(
        staged_stream(spark, landing), location, os.path.join(work, "ckpt"),
        base=jobs.base_path(data_dir), after_apply=after_apply))
    return pipeline.read_silent(spark, location)


def stream_upsert_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table kept current from the feed and the operators' deletions, streamed side by side."""
    work = new_work_dir(spark, "stream-deletes")
    landing, location = stage_feed(spark, data_dir, work), os.path.join(work, "flights")
    asked = stage(catalog.key_requests(spark, data_dir), "requested_at", work, batches=3)
    requests = (spark.readStream.schema(KEY_REQUEST_SCHEMA)
                .option("maxFilesPerTrigger", files_per_batch(spark, asked, 3)).parquet(asked))
    deletes = pipeline.start_delete_stream(requests, location, os.path.join(work, "ckpt-deletes"))
    run_with_stops(lambda after_apply: pipeline.start_logged_upsert_stream(
        staged_stream(spark, landing), location, os.path.join(work, "ckpt"),
        base=jobs.base_path(data_dir), after_apply=after_apply))
    pipeline.run_to_end(deletes)
    return pipeline.read_undeleted(spark, location)


def stream_console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the test-mode console preview for twenty seconds with its own
    checkpoint, then return the classified events of the staged feed (the
    rows the preview streamed)."""
    work = new_work_dir(spark, "stream-preview")
    landing = stage_feed(spark, data_dir, work)
    pipeline.preview(staged_stream(spark, landing),
                     os.path.join(work, "ckpt"), seconds=20)
    return ingest.classified_events(spark.read.schema(MESSAGE_SCHEMA).parquet(landing))


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-state")
    feed = staged_stream(spark, stage_feed(spark, data_dir, work))
    location = os.path.join(work, "state")
    pipeline.run_to_end(pipeline.start_state_stream(feed, location, os.path.join(work, "ckpt")))
    return stored.read_current(spark, location)


def stream_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-dashboard")
    feed = staged_stream(spark, stage_feed(spark, data_dir, work))
    location, results = os.path.join(work, "flights"), os.path.join(work, "dashboard")
    query = pipeline.start_dashboard_stream(feed, location, os.path.join(work, "ckpt"), results,
                                            TREND_RANGE, base=jobs.base_path(data_dir))
    pipeline.run_to_end(query)
    return pipeline.latest_panel(spark, results, "kpi_summary").select(*metrics.KPI_COLUMNS)


# Reference SQL: after the whole feed each stream equals its batch result.
STREAM_CLASSIFIED_EVENTS_SQL = ingest_plans.CLASSIFIED_EVENTS_SQL
STREAM_UPSERT_STATE_SQL = jobs.FEED_UPSERT_BATCH_SQL
STREAM_RESTART_STATE_SQL = jobs.FEED_UPSERT_BATCH_SQL
STREAM_CURRENT_STATE_SQL = state_plans.FLIGHTS_CURRENT_STATE_SQL
STREAM_KPI_REFRESH_SQL = dashboard.KPI_SUMMARY_SQL
