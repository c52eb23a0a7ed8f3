"""Streaming jobs equal their batch counterparts for any split into micro-batches,
also across a stop after a batch was applied but before it was committed."""

from __future__ import annotations

import datetime as dt
import os

import model
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from aerofold.operators import fold, ingest, metrics
from aerofold.schema import TABLE_NAMES, TABLE_SCHEMA
from aerofold.sources import catalog, stored
from aerofold.streaming import pipeline, replay


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def stage(spark, data_dir, work, files):
    landing = os.path.join(work, "landing")
    (catalog.messages(spark, data_dir).repartitionByRange(files, "seq")
     .sortWithinPartitions("seq").write.parquet(landing))
    return landing


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_classified_stream_equals_batch(spark, small_dir, scratch):
    feed = pipeline.feed_stream(spark, stage(spark, small_dir, scratch, 4), max_files_per_trigger=1)
    out = os.path.join(scratch, "out")
    pipeline.run_to_end(pipeline.start_classified_sink(feed, out, os.path.join(scratch, "ckpt")))
    want = ingest.classified_events(catalog.messages(spark, small_dir))
    assert rows(spark.read.parquet(out).select(*want.columns)) == rows(want)


class Stop(Exception):
    pass


def test_upsert_stream_with_restart(spark, small_dir, scratch):
    landing = stage(spark, small_dir, scratch, 5)
    location, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "ckpt")
    base = catalog.base_table(spark, small_dir)
    applied = []

    def stop_after(batch_id, counts):
        applied.append(batch_id)
        if batch_id == 2 and applied.count(2) == 1:
            raise Stop("stop after apply")

    q = pipeline.start_upsert_stream(pipeline.feed_stream(spark, landing, 1), location, ckpt, base,
                                     after_apply=stop_after)
    with pytest.raises(StreamingQueryException):
        q.awaitTermination()
    q = pipeline.start_upsert_stream(pipeline.feed_stream(spark, landing, 1), location, ckpt, base,
                                     after_apply=stop_after)
    pipeline.run_to_end(q)
    assert applied.count(2) == 2
    want = fold.upsert(base, ingest.accepted_events(catalog.messages(spark, small_dir)))
    assert rows(stored.read_current(spark, location)) == rows(want)
    quarantine = stored.read_quarantine(spark, location)
    want_q = ingest.constraint_violations(catalog.messages(spark, small_dir))
    assert rows(quarantine) == rows(want_q)
    counts = stored.batch_counts(spark, location)
    assert sum(c["read"] for c in counts) == catalog.messages(spark, small_dir).count()


def test_state_stream_equals_fold(spark, small_dir, scratch):
    feed = pipeline.feed_stream(spark, stage(spark, small_dir, scratch, 3), max_files_per_trigger=1)
    location = os.path.join(scratch, "state")
    pipeline.run_to_end(pipeline.start_state_stream(feed, location, os.path.join(scratch, "ckpt")))
    want = fold.current_state(ingest.accepted_events(catalog.messages(spark, small_dir)))
    assert rows(stored.read_current(spark, location)) == rows(want)


def test_dashboard_refresh_uses_whole_table(spark, small_dir, scratch):
    feed = pipeline.feed_stream(spark, stage(spark, small_dir, scratch, 3), max_files_per_trigger=1)
    location, results = os.path.join(scratch, "t"), os.path.join(scratch, "dash")
    base = catalog.base_table(spark, small_dir)
    rng = ("2026-04-14T18:00:00+00:00", "2026-04-15T00:00:00+00:00")
    pipeline.run_to_end(pipeline.start_dashboard_stream(feed, location, os.path.join(scratch, "ckpt"),
                                                        results, rng, base))
    table = fold.upsert(base, ingest.accepted_events(catalog.messages(spark, small_dir)))
    assert rows(pipeline.latest_panel(spark, results, "kpi_summary")) == rows(metrics.kpi_summary(table))
    assert rows(pipeline.latest_panel(spark, results, "avg_delay_by_airline")) == \
        rows(metrics.avg_delay_by(table, "airline"))
    # Every intermediate refresh equals the headline row of the table as it
    # stood right after its batch.
    refreshes = pipeline.published_panels(spark, results)
    assert len(refreshes) == 3
    stream = pipeline.stream_name(spark, os.path.join(scratch, "ckpt"))
    assert stream == pipeline.stream_name(spark, "file:" + os.path.join(scratch, "ckpt"))
    for batch_id, folder in refreshes.items():
        then = stored.read_current(spark, location, through={stream: batch_id})
        assert rows(spark.read.parquet(os.path.join(folder, "kpi_summary"))) == rows(metrics.kpi_summary(then))


def test_console_preview_prints_every_event(spark, small_dir, scratch, capsys):
    feed = pipeline.feed_stream(spark, stage(spark, small_dir, scratch, 2), max_files_per_trigger=1)
    pipeline.preview(feed, os.path.join(scratch, "ckpt"), seconds=15)
    printed = [line.split(" | ")[0] for line in capsys.readouterr().out.splitlines() if not line.startswith("Batch")]
    want = ingest.classified_events(catalog.messages(spark, small_dir)).select("seq").collect()
    assert sorted(printed) == sorted(str(r.seq) for r in want)


def test_upsert_stream_compacts_as_it_goes(spark, small_dir, scratch):
    landing = stage(spark, small_dir, scratch, 5)
    location = os.path.join(scratch, "t")
    base = catalog.base_table(spark, small_dir)
    pipeline.run_to_end(pipeline.start_upsert_stream(pipeline.feed_stream(spark, landing, 1), location,
                                                     os.path.join(scratch, "ckpt"), base, compact_every=2))
    assert len(stored.pending_batches(spark, location)) <= 1
    assert len(stored.commits(spark, location)) == 3
    want = fold.upsert(base, ingest.accepted_events(catalog.messages(spark, small_dir)))
    assert rows(stored.read_current(spark, location)) == rows(want)


def test_staged_files_stay_small_and_fill_few_batches(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(replay, "FILE_ROWS", 20)
    messages = catalog.messages(spark, small_dir)
    landing = replay.stage_feed(spark, small_dir, scratch)
    sizes = [r["count"] for r in spark.read.parquet(landing).groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == messages.count() and max(sizes) <= 40
    out, seen = os.path.join(scratch, "out"), []
    query = (replay.staged_stream(spark, landing).writeStream.trigger(availableNow=True).option("checkpointLocation", out)
             .foreachBatch(lambda batch, i: seen.append(batch.agg(F.min("seq"), F.max("seq"), F.count("*")).first())).start())
    pipeline.run_to_end(query)
    assert 4 <= len(seen) <= replay.BATCHES and sum(n for _, _, n in seen) == sum(sizes)
    assert all(before[1] < after[0] for before, after in zip(seen, seen[1:]))


def test_figures_are_summed_before_they_meet_in_one_task(spark, small_dir, scratch):
    stored.ensure_table(spark, scratch + "/t", catalog.table_path(small_dir, catalog.BASE))
    events = ingest.accepted_events(catalog.messages(spark, small_dir))
    figures = pipeline.figure_changes(scratch + "/t", "s")(spark, 0, events)["figures"]
    assert figures.rdd.getNumPartitions() == 1
    assert "Coalesce" not in figures._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plain(small_dir):
    """Accepted events, stored rows and requests of the small folder as plain Python rows."""
    read = lambda name: model.rows_of(catalog.table_path(small_dir, name))
    return model.Feed(read(catalog.MESSAGES)).accepted(), read(catalog.BASE), read(catalog.KEY_REQUESTS)


def alerts_of(events, base):
    category, out = {r["flight_id"]: r["delay_category"] for r in base}, {}
    for e in events:
        before, now = category.get(e["flight_id"]), e["delay_category"]
        if now in ("MAJOR_DELAY", "CANCELLED") and now != before:
            out[e["seq"]] = (*(e[c] for c in ("flight_id", "flight_number", "origin", "destination", "status", "delay_minutes", "timestamp")), now, before)
        category[e["flight_id"]] = now
    return out


@pytest.mark.parametrize("files", [1, 7])
def test_alerts_do_not_depend_on_the_batches(spark, small_dir, scratch, plain, files):
    landing, location = replay.stage_feed(spark, small_dir, scratch, files), os.path.join(scratch, "t")
    replay.run_with_stops(lambda after_apply: pipeline.start_alert_stream(
        pipeline.feed_stream(spark, landing, 1), location, os.path.join(scratch, "ckpt"),
        catalog.table_path(small_dir, catalog.BASE), after_apply=after_apply), stops=(0,))
    got = [tuple(r) for r in pipeline.read_alerts(spark, location).collect()]
    want = alerts_of(*plain[:2])
    assert len(got) == len(want) > 0 and {r[0]: r[1:] for r in got} == want


def silent(messages, events, base):
    """Reports by the definition, from the whole feed at once."""
    start, end = (f(model.naive(m["ingested_at"]) for m in messages) for f in (min, max))
    stored_rows, grace, out = {r["flight_id"]: r for r in base}, dt.timedelta(hours=2), set()
    for flight, row in model.upsert(base, events).items():
        due, own = row["scheduled_arrival"], [e for e in events if e["flight_id"] == flight]
        if due is None or not start <= due < end - grace or any(due <= e["ingested_at"] <= due + grace for e in own):
            continue
        before = [e for e in own if e["ingested_at"] < due]
        last = before[-1] if before else stored_rows.get(flight)
        if last and last["status"] != "CANCELLED":
            out.add((flight, due, last["status"], before[-1]["ingested_at"] if before else None))
    return out


@pytest.mark.parametrize("files", [1, 7])
def test_silent_flights_do_not_depend_on_the_batches(spark, small_dir, scratch, plain, files):
    # Made up for the test: stored flights that are due while the feed runs, one of them cancelled.
    events, base, _ = plain
    due = min(e["ingested_at"] for e in events) + dt.timedelta(days=3)
    base = [{**r, "scheduled_arrival": due + dt.timedelta(hours=i), "status": "CANCELLED" if i == 1 else r["status"]} for i, r in enumerate(base)]
    table = spark.createDataFrame([tuple(r[c] for c in TABLE_NAMES) for r in base], TABLE_SCHEMA)
    landing, location = replay.stage_feed(spark, small_dir, scratch, files), os.path.join(scratch, "t")
    replay.run_with_stops(lambda after_apply: pipeline.start_silence_stream(
        pipeline.feed_stream(spark, landing, 1), location, os.path.join(scratch, "ckpt"), table, after_apply=after_apply), stops=(0,))
    got = list(map(tuple, pipeline.read_silent(spark, location).collect()))
    want = silent(model.rows_of(catalog.table_path(small_dir, catalog.MESSAGES)), events, base)
    assert len(got) == len(set(got)) and set(got) == want
    assert {r[3] is None for r in want} == {True, False}


def undeleted(events, base, requests):
    deleted = {}
    for r in requests:
        if r["request_type"] == "delete" and r["flight_id"] is not None:
            at = model.naive(r["requested_at"])
            deleted[r["flight_id"]] = max(at, deleted.get(r["flight_id"], at))
    return model.upsert([r for r in base if r["flight_id"] not in deleted],
                        [e for e in events if e["flight_id"] not in deleted or e["ingested_at"] > deleted[e["flight_id"]]])


@pytest.mark.parametrize("deletes_first", [True, False])
def test_deleted_flights_stay_deleted_whichever_stream_is_ahead(spark, small_dir, scratch, plain, deletes_first):
    location = os.path.join(scratch, "t")
    requests = spark.readStream.schema(catalog.KEY_REQUEST_SCHEMA).parquet(
        replay.stage(catalog.key_requests(spark, small_dir), "requested_at", scratch, 2))
    feed = pipeline.feed_stream(spark, stage(spark, small_dir, scratch, 3), 1)
    runs = [lambda: pipeline.start_delete_stream(requests, location, os.path.join(scratch, "deletes")),
            lambda: pipeline.start_logged_upsert_stream(feed, location, os.path.join(scratch, "ckpt"), catalog.base_table(spark, small_dir))]
    for start in runs if deletes_first else reversed(runs):
        pipeline.run_to_end(start())
    want = undeleted(*plain)
    got = {r.flight_id: r.asDict() for r in pipeline.read_undeleted(spark, location).collect()}
    assert got == want and len(want) < len(model.upsert(plain[1], plain[0]))
