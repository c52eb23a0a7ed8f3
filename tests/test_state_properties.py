"""Random feeds and stored tables: the fold, the ordered per-key scans and
the daily history equal a sequential brute-force run.  All flights, keys and
times are made up by the test."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model
from aerofold.operators import fold, history, ingest, sequence
from aerofold.schema import MESSAGE_SCHEMA, TABLE_SCHEMA

START = dt.datetime(2026, 3, 6)
KEYS = ["A1", "B2", "C3", "D4", "HOT"]


@st.composite
def feeds(draw):
    n = draw(st.integers(1, 60))
    # Unique arrival positions whose order need not follow ingest time.
    order = draw(st.permutations(range(n)))
    rows, t = [], START
    for i in range(n):
        t += dt.timedelta(minutes=draw(st.integers(0, 900)))
        key = draw(st.sampled_from(KEYS + ["HOT"] * 3))
        event = {"flight_id": key, "flight_number": key, "airline": draw(st.sampled_from(["Ax", "By"])),
                 "origin": draw(st.sampled_from(["AAA", "BBB"])), "destination": "CCC", "airport": "AAA",
                 "status": draw(st.sampled_from(["ON_TIME", "DELAYED", "CANCELLED"])),
                 "delay_minutes": draw(st.sampled_from([0, 5, 20, 45, None])),
                 "weather_condition": draw(st.sampled_from(["Rain", None])),
                 "timestamp": (t - dt.timedelta(minutes=draw(st.integers(-30, 600)))).isoformat()}
        rows.append((1000 + 3 * order[i], b"k", json.dumps(event).encode(), t))
    base = []
    for j, key in enumerate(draw(st.lists(st.sampled_from(KEYS), unique=True, max_size=3))):
        ts = START + dt.timedelta(hours=draw(st.integers(-48, 48)))
        base.append((j + 1, key, key, "Ax", "AAA", "CCC", "AAA", None, None, None, None, "ON_TIME", 0,
                     draw(st.sampled_from(["ON_TIME", "MAJOR_DELAY"])), None, ts, ts))
    return rows, base


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(feeds())
def test_state_operators_match_brute_force(spark, feed):
    rows, base_rows = feed
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    base = spark.createDataFrame(base_rows, TABLE_SCHEMA)
    accepted = ingest.accepted_events(msgs)
    events = model.Feed([{"seq": s, "msg_value": v, "ingested_at": t} for s, _, v, t in rows]).accepted()
    base_dicts = [dict(zip(TABLE_SCHEMA.names, r)) for r in base_rows]

    got = {r.flight_id: r.asDict() for r in fold.upsert(base, accepted).collect()}
    assert got == model.upsert(base_dicts, events)

    prior = {b["flight_id"]: b["event_timestamp"] for b in base_dicts}
    late, prev, trans = {}, {}, Counter()
    for e in events:
        k, p = e["flight_id"], prior.get(e["flight_id"])
        if p is not None and e["timestamp"] < p:
            late[e["seq"]] = p
        prior[k] = e["timestamp"] if p is None else max(p, e["timestamp"])
        if k in prev and prev[k] != e["status"]:
            trans[(prev[k], e["status"])] += 1
        prev[k] = e["status"]
    got_late = {r.seq: r.prior for r in sequence.late_events(accepted, base, rows_per_chunk=4,
                                                            min_chunks=1).collect()}
    assert got_late == late
    got_trans = {(r.from_status, r.to_status): r.transitions
                 for r in sequence.status_transitions(accepted, rows_per_chunk=4, min_chunks=1).collect()}
    assert got_trans == dict(trans)

    first, last = dt.date(2026, 3, 8), max(t for *_, t in rows).date()
    want, day = [], first
    while day <= last:
        cut = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        table = model.upsert(base_dicts, [e for e in events if e["ingested_at"] < cut])
        for cat, n in sorted(Counter(r["delay_category"] for r in table.values()).items()):
            want.append((day, cat, n))
        day += dt.timedelta(days=1)
    got_hist = [tuple(r) for r in history.daily_category_counts(base, accepted, first, last).collect()]
    assert got_hist == want
