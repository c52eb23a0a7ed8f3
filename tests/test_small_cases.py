"""Hand-built cases: classification bounds, upsert order, empty tables,
batch-split and replay invariance, and plan shape.

Every flight, airline and message below is made up for these tests; only the
limits of the delay categories and of the table's rules are given."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from aerofold.functions.classify import delay_category
from aerofold.operators import fold, ingest, keyed, metrics, sequence
from aerofold.plans import jobs
from aerofold.schema import INSERT_SCHEMA, MESSAGE_SCHEMA, TABLE_SCHEMA
from aerofold.sources import stored

T0 = dt.datetime(2024, 1, 1, 10, 0)


def msg(seq, body, ingested=None):
    value = body if isinstance(body, (bytes, type(None))) else json.dumps(body).encode()
    return (seq, b"k", value, ingested or T0 + dt.timedelta(seconds=seq))


def event(fid, ts, status="ON_TIME", delay=0, origin="LIS", dest="OSL", dep=None, weather="Clear",
          airline="Tern Air", airport=None):
    return {"flight_id": fid, "flight_number": fid, "airline": airline, "origin": origin,
            "destination": dest, "airport": airport or origin, "scheduled_departure": "2024-01-01T09:30:00",
            "actual_departure": dep, "scheduled_arrival": "2024-01-01T11:30:00", "actual_arrival": None,
            "status": status, "delay_minutes": delay, "weather_condition": weather, "timestamp": ts}


def messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


@pytest.mark.parametrize("status", ["DELAYED", "DIVERTED", "ON_TIME", "cancelled", None])
def test_classification_follows_the_delay(spark, status):
    # Each range by its first and last minute; only the exact status CANCELLED overrides the delay.
    ranges = {"ON_TIME": [0], "MINOR_DELAY": [1, 15], "MODERATE_DELAY": [16, 30], "MAJOR_DELAY": [31, 2**31 - 1],
              "UNKNOWN": [-1, None]}
    want = [(delay, name) for name, delays in ranges.items() for delay in delays]
    df = spark.createDataFrame([(status, delay) for delay, _ in want], "status string, delay_minutes int")
    got = df.select("delay_minutes", delay_category(F.col("status"), F.col("delay_minutes"))).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    cancelled = df.select(delay_category(F.lit("CANCELLED"), F.col("delay_minutes")).alias("c")).distinct().collect()
    assert [r.c for r in cancelled] == ["CANCELLED"]


def test_first_arrival_keeps_the_route_and_last_sets_the_status(spark):
    # A ferry hop is re-routed twice; its last message to arrive is the oldest by event time and lacks the weather.
    hops = [("OSL", "VIE", "2025-06-03T07:40:00", 18), ("OSL", "GVA", "2025-06-03T08:05:00", 33),
            ("LIS", "VIE", "2025-06-03T06:55:00", 4)]
    rows = [msg(10 * k, event("QX77-250603", when, "DELAYED", delay, start, end, weather=None if k == 3 else "Fog"))
            for k, (start, end, when, delay) in enumerate(hops, 1)]
    (row,) = fold.current_state(ingest.accepted_events(messages(spark, rows))).collect()
    assert (row.origin, row.destination) == ("OSL", "VIE")
    assert (row.delay_minutes, row.delay_category, row.weather_condition) == (4, "MINOR_DELAY", None)
    assert row.event_timestamp == dt.datetime(2025, 6, 3, 6, 55)


def test_bad_input_never_fails(spark):
    # Deliberately broken message bodies, made up for this test.
    good = event("X1", "2024-01-01T10:00:00", "DELAYED", 22)
    bodies = [None, b"", b"ping", b"null", b"{}", b'[{"a":1}]', b'{"flight_id": "X', b"\xef\xbb\xbf{}",
              json.dumps({**good, "delay_minutes": "22"}).encode(),
              json.dumps({**good, "delay_minutes": 22.5}).encode(),
              json.dumps({**good, "delay_minutes": 3000000000}).encode(),
              json.dumps({**good, "timestamp": "junk"}).encode(),
              json.dumps({**good, "timestamp": 1704103200}).encode(),
              json.dumps({**good, "timestamp": "2024-01-01T15:30:00+05:30"}).encode(),
              json.dumps({**good, "flight_id": 123}).encode(),
              json.dumps({k.upper() if k == "status" else k: v for k, v in good.items()}).encode()]
    df = messages(spark, [msg(i, b) for i, b in enumerate(bodies)])
    out = {r.seq: r for r in ingest.ingest_outcomes(df).collect()}
    assert [out[i].outcome for i in range(8)] == ["null_body"] + ["malformed"] * 3 + ["missing_required"] + \
        ["malformed"] * 3
    parsed = {r.seq: r for r in ingest.parse_events(df).collect()}
    assert [parsed[i].delay_minutes for i in (8, 9, 10)] == [None, None, None]
    assert parsed[8].flight_id == "X1" and parsed[11].timestamp is None
    assert parsed[12].timestamp == dt.datetime(2024, 1, 1, 10, 0)
    assert parsed[13].timestamp == dt.datetime(2024, 1, 1, 10, 0)
    assert parsed[14].flight_id == "123" and out[15].missing == ["status"]


def test_empty_and_cancelled_only_tables(spark):
    empty = spark.createDataFrame([], TABLE_SCHEMA)
    assert metrics.kpi_summary(empty).collect()[0].asDict() == {
        "total_flights": 0, "delayed_flights": 0, "cancelled_flights": 0, "on_time_flights": 0,
        "on_time_pct": None, "avg_delay": None}
    assert metrics.avg_delay_by(empty, "airline").count() == 0
    assert metrics.category_distribution(empty).count() == 0
    row = (1, "TN1", "TN1", "Tern Air", "LIS", "OSL", "LIS", None, None, None, None, "CANCELLED", 0,
           "CANCELLED", None, T0, T0)
    cancelled = spark.createDataFrame([row], TABLE_SCHEMA)
    k = metrics.kpi_summary(cancelled).collect()[0]
    assert (k.on_time_pct, k.avg_delay, k.cancelled_flights) == (0.0, None, 1)


def random_feed(n, keys, seed):
    rnd = random.Random(seed)
    rows = []
    for seq in range(1, n + 1):
        fid = f"K{rnd.randrange(keys)}"
        ts = (T0 + dt.timedelta(minutes=rnd.randrange(-300, 300))).isoformat()
        st = rnd.choice(["ON_TIME", "DELAYED", "CANCELLED", "delayed"])
        rows.append(msg(seq, event(fid, ts, st, rnd.choice([0, 5, 20, 40, None, -3]),
                                   rnd.choice(["LIS", "OSL", "VIE"]), "GVA",
                                   weather=rnd.choice([None, "Rain"]))))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_and_replay_gives_same_table(spark, scratch, seed):
    rows = random_feed(300, 12, seed)
    whole = fold.current_state(ingest.accepted_events(messages(spark, rows)))
    want = sorted(map(tuple, whole.collect()))
    rnd = random.Random(seed)
    cuts = sorted(rnd.sample(range(1, len(rows)), 6))
    parts = [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])]
    location = os.path.join(scratch, "table")
    stored.ensure_table(spark, location)
    order = list(range(len(parts)))
    rnd.shuffle(order)
    for i in order:
        jobs.apply_feed(spark, messages(spark, parts[i]), location, "test", i)
    # A replayed batch is found applied and writes nothing.
    assert jobs.apply_feed(spark, messages(spark, parts[order[0]]), location, "test", order[0]) == {"skipped": True}
    assert sorted(map(tuple, stored.read_current(spark, location).collect())) == want
    stored.compact(spark, location)
    assert sorted(map(tuple, stored.read_current(spark, location).collect())) == want
    assert stored.pending_batches(spark, location) == []


def test_ensure_table_creates_once(spark, scratch):
    location = os.path.join(scratch, "fresh")
    assert stored.ensure_table(spark, location) is True
    t = stored.read_current(spark, location)
    assert t.count() == 0 and t.schema.names == TABLE_SCHEMA.names
    assert stored.ensure_table(spark, location) is False
    assert len(stored.commits(spark, location)) == 1


def test_batch_counts_recorded(spark, scratch):
    rows = random_feed(50, 5, 3) + [msg(100, None), msg(101, b"ping")]
    location = os.path.join(scratch, "t")
    stored.ensure_table(spark, location)
    counts = jobs.apply_feed(spark, messages(spark, rows), location, "b", 0)
    assert counts["read"] == 52 and counts["dropped"] == 2
    assert stored.batch_counts(spark, location)[0]["read"] == 52


def test_plan_shapes(spark):
    rows = random_feed(40, 5, 4)
    t = fold.current_state(ingest.accepted_events(messages(spark, rows)))
    plan = t._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    parsed = ingest.classified_events(messages(spark, rows))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_replay_requests_and_inserts(spark):
    base = spark.createDataFrame([(1, "A", "A", "x", "LIS", "OSL", "LIS", None, None, None, None, "ON_TIME", 0,
                                   "ON_TIME", None, T0, T0)], TABLE_SCHEMA)
    reqs = spark.createDataFrame(
        [(1, "lookup", "A", T0), (2, "delete", "A", T0 + dt.timedelta(1)), (3, "lookup", "A", T0 + dt.timedelta(2)),
         (4, "delete", "A", T0 + dt.timedelta(3)), (5, "lookup", None, T0), (6, "lookup", "a", T0)],
        "request_id long, request_type string, flight_id string, requested_at timestamp")
    got = {r.request_id: r.found for r in keyed.replay_requests(base, reqs).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False}
    ins_schema = ("insert_id long, flight_id string, flight_number string, airline string, origin string, "
                  "destination string, airport string, scheduled_departure timestamp, actual_departure timestamp,"
                  " scheduled_arrival timestamp, actual_arrival timestamp, status string, delay_minutes int, "
                  "delay_category string, weather_condition string, event_timestamp timestamp")
    ins = spark.createDataFrame([
        (1, "A", "A", "x", "LIS", "OSL", "LIS", None, None, None, None, "ON_TIME", 0, "ON_TIME", None, T0),
        (2, "B", "B", None, "LIS", "OSL", "LIS", None, None, None, None, "ON_TIME", 0, "ON_TIME", None, T0),
        (3, "B", "B", "x", "LIS", "OSL", "LIS", None, None, None, None, "ON_TIME", None, "ON_TIME", None, T0),
        (4, "B", "B", "x", "LIS", "OSL", "LIS", None, None, None, None, "DELAYED", 5, "MINOR_DELAY", None, T0),
        (5, "C", "C", "x", "LISBONLISBON", "OSL", "LIS", None, None, None, None, "ON_TIME", 0, "ON_TIME", None, T0),
    ], ins_schema)
    winners, failed = keyed.plan_inserts(base, ins)
    assert [r.insert_id for r in winners.collect()] == [3]
    reasons = {r.insert_id: r.reason for r in failed.collect()}
    assert reasons == {1: "duplicate_key_stored", 2: "airline_null", 4: "duplicate_key_earlier_insert",
                       5: "origin_too_long"}
    new = keyed.inserted_rows(winners, 10, F.lit(T0)).collect()[0]
    assert (new.id, new.delay_minutes) == (13, 0)


def test_fail_mode_rejects_batch(spark, scratch):
    rows = [msg(1, event("A1", "2024-01-01T10:00:00")), msg(2, event("A2", "2024-01-01T10:00:00", airline=None))]
    location = os.path.join(scratch, "strict")
    stored.ensure_table(spark, location)
    with pytest.raises(jobs.RuleViolation):
        jobs.apply_feed(spark, messages(spark, rows), location, "b", 0, on_violation="fail")
    assert stored.pending_batches(spark, location) == []
    assert stored.read_current(spark, location).count() == 0


def test_compaction_keeps_old_version_readable(spark, scratch):
    location = os.path.join(scratch, "c")
    stored.ensure_table(spark, location)
    jobs.apply_feed(spark, messages(spark, random_feed(30, 4, 9)), location, "b", 0)
    before = stored.current_commit(spark, location)
    stored.compact(spark, location)
    after = stored.current_commit(spark, location)
    assert after["number"] == before["number"] + 1 and after["absorbed"] == {"b": [[0, 0]]}
    assert spark.read.parquet(os.path.join(location, before["base"])).count() == 0
    stats = {r.column: r for r in stored.read_statistics(spark, location).collect()}
    assert stats["flight_id"].nulls == 0 and stats["flight_id"].rows == 4
    jobs.apply_feed(spark, messages(spark, random_feed(30, 6, 10)), location, "b", 1)
    stored.compact(spark, location, table_name="flights_compaction_check")
    assert spark.table("flights_compaction_check").count() == stored.read_current(spark, location).count()
    described = {r.info_name: r.info_value for r in
                 spark.sql("DESCRIBE EXTENDED flights_compaction_check flight_id").collect()}
    assert described["num_nulls"] == "0"


def test_hot_key_scans_across_many_chunks(spark):
    # One key carries a third of the feed; tiny chunks force the carry between
    # chunks to be right for every boundary.
    rnd = random.Random(5)
    rows = []
    for seq in range(1, 601):
        fid = "HOT" if seq % 3 == 0 else f"K{rnd.randrange(40)}"
        ts = (T0 + dt.timedelta(minutes=rnd.randrange(-600, 600))).isoformat()
        rows.append(msg(seq * 7, event(fid, ts, rnd.choice(["ON_TIME", "DELAYED", "CANCELLED"]))))
    accepted = ingest.accepted_events(messages(spark, rows))
    late = {r.seq: r for r in sequence.late_events(accepted, rows_per_chunk=10, min_chunks=1).collect()}
    trans = {(r.from_status, r.to_status): r.transitions
             for r in sequence.status_transitions(accepted, rows_per_chunk=10, min_chunks=1).collect()}
    prior, prev, want_late, want_trans = {}, {}, {}, {}
    for seq, _, body, _ in rows:
        e = json.loads(body)
        k, t = e["flight_id"], dt.datetime.fromisoformat(e["timestamp"])
        if k in prior and t < prior[k]:
            want_late[seq] = prior[k]
        prior[k] = max(prior.get(k, t), t)
        if k in prev and prev[k] != e["status"]:
            want_trans[(prev[k], e["status"])] = want_trans.get((prev[k], e["status"]), 0) + 1
        prev[k] = e["status"]
    assert {s: r.prior for s, r in late.items()} == want_late
    assert trans == want_trans


def test_chunks_of_a_partitioned_log_stay_small(spark):
    # Three log partitions, each with 1,000 offsets, lie 2^40 positions apart.
    rows = spark.range(3000).select((F.expr("id div 1000") * 2**40 + F.col("id") % 1000).cast("bigint").alias("seq"))
    lo, width = sequence.chunk_width(rows, rows_per_chunk=50, min_chunks=1)
    sizes = [r["count"] for r in sequence.with_chunk(rows, lo, width).groupBy("chunk").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 50


def test_trend_defaults_to_last_six_hours(spark):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(i, f"F{i}", f"F{i}", "x", "LIS", "OSL", "LIS", None, None, None, None, "DELAYED", 10 * i,
             "MINOR_DELAY", None, now - dt.timedelta(hours=h), now) for i, h in enumerate([1, 5, 7])]
    table = spark.createDataFrame(rows, TABLE_SCHEMA)
    got = metrics.delay_trend(table).collect()
    assert sorted(r.avg_delay for r in got) == [0.0, 10.0]


def test_named_table_created_once(spark, scratch):
    location = os.path.join(scratch, "named")
    assert stored.ensure_named_table(spark, "flights_named_check", location) is True
    assert stored.ensure_named_table(spark, "flights_named_check", location) is False
    assert spark.table("flights_named_check").count() == 0


def test_read_merges_pending_increments(spark, scratch):
    location = os.path.join(scratch, "both")
    feed = random_feed(200, 30, 11)
    stored.ensure_table(spark, location)
    jobs.apply_feed(spark, messages(spark, feed[:150]), location, "b", 0)
    stored.compact(spark, location)
    jobs.apply_feed(spark, messages(spark, feed[150:]), location, "b", 1)
    want = sorted(map(tuple, fold.current_state(ingest.accepted_events(messages(spark, feed))).collect()))
    assert sorted(map(tuple, stored.read_current(spark, location).collect())) == want


def test_every_feed_slice_needs_its_own_name(spark, scratch):
    location = os.path.join(scratch, "slices")
    with pytest.raises(TypeError):
        jobs.run_feed_upsert(spark, messages(spark, [msg(1, event("A", "2025-06-03T10:00:00"))]), None, location)
    for batch_id, fid in enumerate(["A", "B"]):
        jobs.run_feed_upsert(spark, messages(spark, [msg(batch_id, event(fid, "2025-06-03T10:00:00"))]), None, location,
                             "hand", batch_id)
    assert {r.flight_id for r in stored.read_current(spark, location).collect()} == {"A", "B"}


def test_late_smaller_batch_id_survives_compaction(spark, scratch):
    location = os.path.join(scratch, "late")
    stored.ensure_table(spark, location)
    for batch_id in (5, 3, 4):
        jobs.apply_feed(spark, messages(spark, [msg(batch_id, event(f"F{batch_id}", "2025-06-03T10:00:00"))]), location, "b", batch_id)
        if batch_id != 3:
            stored.compact(spark, location)
    assert {r.flight_id for r in stored.read_current(spark, location).collect()} == {"F3", "F4", "F5"}
    assert stored.pending_batches(spark, location) == []


def test_overlapping_writer_fails_instead_of_winning(spark, scratch, monkeypatch):
    location = os.path.join(scratch, "race")
    stored.ensure_table(spark, location)
    plan = keyed.plan_inserts

    def overtaken(rows, inserts):
        monkeypatch.setattr(keyed, "plan_inserts", plan)
        stored.compact(spark, location)  # another writer commits first
        return plan(rows, inserts)

    monkeypatch.setattr(keyed, "plan_inserts", overtaken)
    row = (1, "N1", "N1", "Tern Air", "LIS", "OSL", "LIS", None, None, None, None, "ON_TIME", 0, "ON_TIME", None, T0)
    inserts = spark.createDataFrame([row], INSERT_SCHEMA)
    with pytest.raises(Exception, match="(?i)exist"):
        jobs.insert_rows(spark, location, inserts)
    table, _ = jobs.insert_rows(spark, location, inserts)
    assert [r.flight_id for r in table.collect()] == ["N1"]


def test_counts_table_rows_written(spark, scratch):
    location = os.path.join(scratch, "counts")
    stored.ensure_table(spark, location)
    rows = [msg(i, event(f"F{i % 2}", "2025-06-03T10:00:00")) for i in range(6)]
    counts = jobs.apply_feed(spark, messages(spark, rows), location, "b", 0)
    assert (counts["upserted_events"], counts["rows_written"]) == (6, 2)
