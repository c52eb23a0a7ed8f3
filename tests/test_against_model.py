"""Every query over whole tables, checked against the plain-Python model."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

import model
from aerofold.plans import dashboard, ingest, jobs, state
from aerofold.sources import catalog


@pytest.fixture(scope="module")
def world(data_dir):
    messages = model.rows_of(catalog.table_path(data_dir, catalog.MESSAGES))
    base = model.rows_of(catalog.table_path(data_dir, catalog.BASE))
    feed = model.Feed(messages)
    table = model.upsert(base, feed.accepted())
    return {"dir": data_dir, "messages": messages, "base": base, "feed": feed,
            "table": list(table.values()), "inserts": model.rows_of(catalog.table_path(data_dir, catalog.INSERTS)),
            "requests": model.rows_of(catalog.table_path(data_dir, catalog.KEY_REQUESTS))}


def collect(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def by(rows, *keys):
    return sorted(rows, key=lambda r: tuple((r[k] is None, r[k]) for k in keys))


def project(rows, cols):
    return [{c: r[c] for c in cols} for r in rows]


def test_parse_events(spark, world):
    got = by(collect(ingest.parse_events(spark, world["dir"])), "seq")
    cols = ["seq", "ingested_at", *model.EVENT_FIELDS]
    want = [{**{c: r[c] for c in cols}, "delay_minutes": r["raw_delay"]} for r in world["feed"].rows]
    assert len(got) == len(world["messages"])
    assert got == want


def test_valid_normalized_classified(spark, world):
    cols = ["seq", "ingested_at", *model.EVENT_FIELDS, "delay_category"]
    want = project(world["feed"].classified(), cols)
    got = by(collect(ingest.classified_events(spark, world["dir"])), "seq")
    assert got == want
    assert all(r["delay_minutes"] >= 0 for r in got)
    valid = by(collect(ingest.valid_events(spark, world["dir"])), "seq")
    assert [r["seq"] for r in valid] == [r["seq"] for r in want]
    norm = by(collect(ingest.normalized_delays(spark, world["dir"])), "seq")
    assert [r["delay_minutes"] for r in norm] == [r["delay_minutes"] for r in want]


def test_classify_alone(spark, world):
    got = by(collect(ingest.classify_delay_alone(spark, world["dir"])), "seq")
    want = [{"seq": r["seq"], "status": r["status"], "delay_minutes": r["raw_delay"],
             "delay_category": model.category(r["status"], r["raw_delay"])} for r in world["feed"].rows]
    assert got == want
    assert any(r["delay_category"] == "UNKNOWN" for r in got)


def test_constraint_violations_and_quarantine(spark, world):
    want = [{"seq": r["seq"], "flight_id": r["flight_id"], "reasons": r["reasons"]}
            for r in world["feed"].classified() if r["reasons"]]
    got = by(collect(ingest.constraint_violations(spark, world["dir"])), "seq")
    assert got == want
    summary = {r["reason"]: r["events"] for r in collect(ingest.quarantine_summary(spark, world["dir"]))}
    assert summary == dict(Counter(x for r in want for x in r["reasons"]))


def test_dropped_and_quality(spark, world):
    want = [{"seq": r["seq"], "reason": r["outcome"], "missing": r["missing"]}
            for r in world["feed"].rows if r["outcome"] in ("null_body", "malformed", "missing_required")]
    assert by(collect(ingest.dropped_messages(spark, world["dir"])), "seq") == want
    quality = {r["outcome"]: r["messages"] for r in collect(ingest.ingest_quality_summary(spark, world["dir"]))}
    counts = Counter(r["outcome"] for r in world["feed"].rows)
    assert quality == {k: counts.get(k, 0) for k in
                       ["null_body", "malformed", "missing_required", "rejected", "accepted"]}
    assert sum(quality.values()) == len(world["messages"])


def test_duplicate_messages(spark, world):
    groups = defaultdict(list)
    for m in world["messages"]:
        groups[(m["msg_key"], m["msg_value"])].append(m["seq"])
    want = by([{"msg_key": k[0], "first_seq": min(v), "last_seq": max(v), "copies": len(v)}
               for k, v in groups.items() if len(v) > 1], "first_seq")
    got = by(collect(ingest.duplicate_messages(spark, world["dir"])), "first_seq")
    assert got == want


def test_dedupe_events(spark, world):
    last = {}
    for r in world["feed"].classified():
        last[r["flight_id"]] = r
    cols = ["seq", "ingested_at", *model.EVENT_FIELDS, "delay_category"]
    want = by(project(list(last.values()), cols), "flight_id")
    assert by(collect(ingest.dedupe_events(spark, world["dir"])), "flight_id") == want


def test_upserted_table(spark, world):
    want = by(world["table"], "flight_id")
    assert by(collect(state.upserted_table(spark, world["dir"])), "flight_id") == want
    assert by(collect(jobs.feed_upsert_batch(spark, world["dir"])), "flight_id") == want
    assert by(collect(jobs.flights_compacted(spark, world["dir"])), "flight_id") == want


def test_current_state_alone(spark, world):
    want = by(list(model.upsert([], world["feed"].accepted()).values()), "flight_id")
    assert by(collect(state.flights_current_state(spark, world["dir"])), "flight_id") == want


def test_state_by_event_time(spark, world):
    events = sorted(world["feed"].accepted(), key=lambda r: (r["timestamp"], r["seq"]))
    first, last = {}, {}
    for e in events:
        first.setdefault(e["flight_id"], e)
        last[e["flight_id"]] = e
    want = []
    for k in first:
        f, lst = first[k], last[k]
        row = {c: f[c] for c in model.TABLE if c in f}
        row.update({"id": f["seq"], "created_at": f["ingested_at"]})
        row.update({c: lst[c] for c in model.REPLACED if c in lst})
        row["event_timestamp"] = lst["timestamp"]
        want.append({c: row[c] for c in model.TABLE})
    got = by(collect(state.flights_state_by_event_time(spark, world["dir"])), "flight_id")
    assert got == by(want, "flight_id")


def test_state_as_of(spark, world):
    cut = dt.datetime(2026, 3, 20)
    early = model.Feed([m for m in world["messages"] if model.naive(m["ingested_at"]) <= cut])
    want = by(list(model.upsert(world["base"], early.accepted()).values()), "flight_id")
    assert by(collect(state.state_as_of(spark, world["dir"])), "flight_id") == want


def test_upsert_changes_and_event_counts(spark, world):
    base_keys = {r["flight_id"] for r in world["base"]}
    n = Counter(r["flight_id"] for r in world["feed"].accepted())
    want = by([{"flight_id": k,
                "change": "inserted" if k not in base_keys else ("updated" if n[k] else "unchanged"),
                "events": n.get(k, 0)} for k in base_keys | set(n)], "flight_id")
    assert by(collect(state.upsert_changes(spark, world["dir"])), "flight_id") == want
    ev = defaultdict(list)
    for r in world["feed"].accepted():
        ev[r["flight_id"]].append(r)
    want = by([{"flight_id": k, "events": len(v), "first_seq": v[0]["seq"], "last_seq": v[-1]["seq"],
                "first_ingested_at": v[0]["ingested_at"], "last_ingested_at": v[-1]["ingested_at"]}
               for k, v in ev.items()], "flight_id")
    assert by(collect(state.flight_event_counts(spark, world["dir"])), "flight_id") == want


def test_late_events_and_transitions(spark, world):
    prior = {r["flight_id"]: model.naive(r["event_timestamp"]) for r in world["base"]}
    prev_status, late, trans = {}, [], Counter()
    for e in world["feed"].accepted():
        k, p = e["flight_id"], prior.get(e["flight_id"])
        if p is not None and e["timestamp"] < p:
            late.append({"seq": e["seq"], "flight_id": k, "timestamp": e["timestamp"], "prior": p,
                         "behind_minutes": int((p - e["timestamp"]) // dt.timedelta(minutes=1))})
        prior[k] = e["timestamp"] if p is None else max(p, e["timestamp"])
        if k in prev_status and prev_status[k] != e["status"]:
            trans[(prev_status[k], e["status"])] += 1
        prev_status[k] = e["status"]
    assert by(collect(state.late_event_overwrites(spark, world["dir"])), "seq") == late
    got = {(r["from_status"], r["to_status"]): r["transitions"]
           for r in collect(state.status_transition_counts(spark, world["dir"]))}
    assert got == dict(trans)


def test_headline_figures(spark, world):
    want = model.kpis(world["table"])
    assert collect(dashboard.kpi_summary(spark, world["dir"])) == [want]
    for name in want:
        assert collect(getattr(dashboard, name)(spark, world["dir"])) == [{name: want[name]}]
    assert collect(dashboard.stored_table_kpis(spark, world["dir"])) == \
        [model.kpis(list(model.base_rows(world["base"]).values()))]


def test_grouped_averages(spark, world):
    t = world["table"]
    for key, fn in (("airline", dashboard.avg_delay_by_airline), ("airport", dashboard.avg_delay_by_airport)):
        m = model.by_key_mean(t, key)
        want = sorted(({key: k[0], "avg_delay": v[0]} for k, v in m.items()),
                      key=lambda r: (-r["avg_delay"], r[key]))
        assert collect(fn(spark, world["dir"])) == want
    m = model.by_key_mean(t, "airport")
    ranked = sorted(({"airport": k[0], "avg_delay": v[0], "flights": v[1]} for k, v in m.items()),
                    key=lambda r: (-r["avg_delay"], r["airport"]))
    assert collect(dashboard.avg_delay_by_airport_top10(spark, world["dir"])) == \
        project(ranked[:10], ["airport", "avg_delay"])
    assert collect(dashboard.top_delayed_airports(spark, world["dir"])) == ranked[:10]
    m = model.by_key_mean(t, "airline", "airport")
    want = by([{"airline": k[0], "airport": k[1], "flights": v[1], "avg_delay": v[0]} for k, v in m.items()],
              "airline", "airport")
    assert by(collect(dashboard.avg_delay_by_airline_airport(spark, world["dir"])), "airline", "airport") == want


def test_distribution_and_top_k(spark, world):
    t = world["table"]
    c = Counter(r["delay_category"] for r in t)
    want = sorted(({"delay_category": k, "flights": v} for k, v in c.items()),
                  key=lambda r: (-r["flights"], r["delay_category"]))
    assert collect(dashboard.category_distribution(spark, world["dir"])) == want
    recent = sorted(t, key=lambda r: r["flight_id"])
    recent = sorted(recent, key=lambda r: r["event_timestamp"], reverse=True)[:15]
    cols = ["flight_number", "airline", "origin", "destination", "status", "delay_minutes",
            "delay_category", "event_timestamp"]
    assert collect(dashboard.recent_flights(spark, world["dir"])) == project(recent, cols)
    newest = sorted(sorted(t, key=lambda r: r["flight_id"]), key=lambda r: r["created_at"], reverse=True)[:5]
    assert collect(dashboard.newest_flights(spark, world["dir"])) == \
        project(newest, ["flight_id", "status", "delay_category"])


def test_delay_trend(spark, world):
    lo, hi = dt.datetime(2026, 4, 14, 18), dt.datetime(2026, 4, 15)
    groups = defaultdict(list)
    for r in world["table"]:
        if r["status"] != "CANCELLED" and lo <= r["event_timestamp"] <= hi:
            groups[r["event_timestamp"].replace(second=0, microsecond=0)].append(r["delay_minutes"])
    got = collect(dashboard.delay_trend(spark, world["dir"]))
    assert [g["time"] for g in got] == sorted(groups)
    for g in got:
        v = groups[g["time"]]
        assert g["avg_delay"] == pytest.approx(sum(v) / len(v), rel=1e-12)


def test_per_airline_route_and_day(spark, world):
    t = world["table"]
    per = defaultdict(list)
    for r in t:
        per[r["airline"]].append(r)
    want = by([{"airline": k, "flights": len(v),
                "on_time_pct": model.round1((100 * sum(x["delay_category"] == "ON_TIME" for x in v), len(v)))}
               for k, v in per.items()], "airline")
    assert by(collect(dashboard.on_time_pct_by_airline(spark, world["dir"])), "airline") == want
    routes = defaultdict(list)
    for r in t:
        routes[(r["origin"], r["destination"])].append(r)
    want = by([{"origin": k[0], "destination": k[1], "flights": len(v),
                "cancelled": sum(x["status"] == "CANCELLED" for x in v),
                "avg_delay": model.round1(model.mean(x["delay_minutes"] for x in v if x["status"] != "CANCELLED"))}
               for k, v in routes.items()], "origin", "destination")
    assert by(collect(dashboard.route_delay_summary(spark, world["dir"])), "origin", "destination") == want
    days = defaultdict(list)
    for r in t:
        days[r["event_timestamp"].date()].append(r)
    want = [{"day": d, **model.kpis(v)} for d, v in sorted(days.items())]
    assert collect(dashboard.daily_kpi_series(spark, world["dir"])) == want
    sched = defaultdict(list)
    for r in t:
        if r["status"] != "CANCELLED" and r["scheduled_departure"] is not None:
            sched[(r["scheduled_departure"].date(), r["airline"])].append(r["delay_minutes"])
    want = by([{"day": k[0], "airline": k[1], "flights": len(v), "avg_delay": model.round1(model.mean(v))}
               for k, v in sched.items()], "day", "airline")
    assert by(collect(dashboard.daily_delay_by_airline(spark, world["dir"])), "day", "airline") == want


def test_daily_state_history(spark, world):
    last = max(model.naive(m["ingested_at"]) for m in world["messages"]).date()
    day, want = dt.date(2026, 3, 8), []
    accepted = world["feed"].accepted()
    while day <= last:
        midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        t = model.upsert(world["base"], [e for e in accepted if e["ingested_at"] < midnight])
        for cat, n in sorted(Counter(r["delay_category"] for r in t.values()).items()):
            want.append({"day": day, "delay_category": cat, "flights": n})
        day += dt.timedelta(days=1)
    assert collect(dashboard.daily_state_history(spark, world["dir"])) == want


def test_requests(spark, world):
    base = {r["flight_id"]: r for r in world["base"]}
    reqs = world["requests"]
    looked = {r["flight_id"] for r in reqs if r["request_type"] == "lookup"}
    got = collect(state.flight_lookup(spark, world["dir"]))
    assert sorted(r["flight_id"] for r in got) == sorted(k for k in base if k in looked)
    deleted = {r["flight_id"] for r in reqs if r["request_type"] == "delete"}
    got = collect(jobs.flights_delete(spark, world["dir"]))
    assert sorted(r["flight_id"] for r in got) == sorted(k for k in base if k not in deleted)
    live, want = set(base), []
    for r in sorted(reqs, key=lambda r: (r["requested_at"], r["request_id"])):
        found = r["flight_id"] is not None and r["flight_id"] in live
        if r["request_type"] == "delete" and found:
            live.discard(r["flight_id"])
        want.append({"request_id": r["request_id"], "request_type": r["request_type"],
                     "flight_id": r["flight_id"], "found": found})
    assert by(collect(state.key_request_replay(spark, world["dir"])), "request_id") == \
        by(want, "request_id")


def test_inserts(spark, world):
    limits = dict(model.LENGTHS + [("delay_category", 20)])
    required = ["flight_id", "flight_number", "airline", "origin", "destination", "airport", "status",
                "delay_category", "event_timestamp"]
    live, added = {r["flight_id"] for r in world["base"]}, []
    for r in sorted(world["inserts"], key=lambda r: r["insert_id"]):
        bad = any(r[c] is None for c in required) or any(
            r[c] is not None and len(r[c]) > n for c, n in limits.items())
        if bad or r["flight_id"] in live:
            continue
        live.add(r["flight_id"])
        added.append(r)
    got = collect(jobs.flights_insert(spark, world["dir"]))
    assert len(got) == len(world["base"]) + len(added)
    assert len({r["id"] for r in got}) == len(got)
    by_key = {r["flight_id"]: r for r in got}
    for r in added:
        row = by_key[r["flight_id"]]
        assert row["delay_minutes"] == (r["delay_minutes"] if r["delay_minutes"] is not None else 0)
        assert row["status"] == r["status"] and row["delay_category"] == r["delay_category"]


def test_roundtrip_and_publish(spark, world):
    got = by(collect(ingest.event_json_roundtrip(spark, world["dir"])), "flight_id")
    want = []
    for r in model.base_rows(world["base"]).values():
        want.append({**{c: r[c] for c in model.EVENT_FIELDS if c != "timestamp"},
                     "timestamp": r["event_timestamp"]})
    want = [{c: w[c] for c in model.EVENT_FIELDS} for w in by(want, "flight_id")]
    assert got == want
    for m in collect(ingest.event_publish(spark, world["dir"]))[:50]:
        assert model.parse_message(m["msg_value"])[0] == "parsed"
        assert b": " not in m["msg_value"] and b", " not in m["msg_value"].split(b'"airline"')[0]


def test_reports(spark, world):
    t = world["table"]
    snap = collect(jobs.daily_snapshot(spark, world["dir"]))
    cats = Counter(r["delay_category"] for r in t)
    got_cats = {r["label"]: r for r in snap if r["section"] == "category"}
    assert {k: v["value"] for k, v in got_cats.items()} == {k: float(v) for k, v in cats.items()}
    assert all(v["line"] == f"{k}: {int(v['value'])}" for k, v in got_cats.items())
    m = model.by_key_mean(t, "airline")
    got_air = {r["label"]: r for r in snap if r["section"] == "airline"}
    assert {k: v["value"] for k, v in got_air.items()} == {k[0]: v[0] for k, v in m.items()}
    ranked = sorted(got_air.values(), key=lambda r: (-r["value"], r["label"]))
    assert [r["position"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert all(r["line"] == f"{r['label']}: {r['value']:.1f} min" for r in ranked)
    health = collect(jobs.table_health(spark, world["dir"]))
    assert health == [{"as_of": dt.datetime(2026, 4, 18), "total_rows": len(t), "status": "OK"}]


def test_approx_total(spark, world):
    exact = len(world["table"])
    est = collect(state.approx_total_flights(spark, world["dir"]))[0]["flights_estimate"]
    assert abs(est - exact) <= 0.05 * exact


def test_ensure_state_table_on_existing(spark, world):
    got = by(collect(jobs.ensure_state_table(spark, world["dir"])), "flight_id")
    assert got == by(list(model.base_rows(world["base"]).values()), "flight_id")


def test_delay_by_weather(spark, world):
    groups = defaultdict(list)
    for r in world["table"]:
        if r["status"] != "CANCELLED":
            groups[r["weather_condition"]].append(r)
    want = [{"weather_condition": k, "flights": len(v),
             "avg_delay": model.round1(model.mean(x["delay_minutes"] for x in v)),
             "delayed_pct": model.round1((100 * sum(x["delay_category"] in
                                                    ("MINOR_DELAY", "MODERATE_DELAY", "MAJOR_DELAY") for x in v),
                                          len(v)))}
            for k, v in groups.items()]
    want.sort(key=lambda r: (-r["avg_delay"], r["weather_condition"] is not None, r["weather_condition"] or ""))
    assert collect(dashboard.delay_by_weather(spark, world["dir"])) == want


def test_ingest_lag_by_day(spark, world):
    days = defaultdict(list)
    for e in world["feed"].accepted():
        lag = e["ingested_at"] - e["timestamp"]
        days[e["ingested_at"].date()].append(lag)
    want = []
    for d, lags in sorted(days.items()):
        mins = [lag // dt.timedelta(minutes=1) for lag in lags]
        want.append({"day": d, "events": len(lags), "late_events": sum(lag > dt.timedelta(hours=1) for lag in lags),
                     "max_lag_minutes": max(mins), "avg_lag_minutes": model.round1(model.mean(mins))})
    assert collect(dashboard.ingest_lag_by_day(spark, world["dir"])) == want


def expected_body(r) -> bytes:
    def text(v):
        return None if v is None else v.strftime("%Y-%m-%dT%H:%M:%S.%f")
    obj = {}
    for c in model.EVENT_FIELDS:
        v = r["event_timestamp"] if c == "timestamp" else r[c]
        obj[c] = text(v) if c in model.TIME_FIELDS else v
    return json.dumps(obj, ensure_ascii=False, separators=(",", ":")).encode("utf-8")


def test_publish_bytes_exact(spark, world):
    got = {m["msg_key"]: m["msg_value"] for m in collect(ingest.event_publish(spark, world["dir"]))}
    base = model.base_rows(world["base"])
    assert len(got) == len(base)
    for fid, r in base.items():
        assert got[fid.encode("utf-8")] == expected_body(r)


def test_hourly_delay_profile(spark, world):
    groups = defaultdict(list)
    for r in world["table"]:
        if r["status"] != "CANCELLED" and r["scheduled_departure"] is not None:
            groups[(r["airport"], r["scheduled_departure"].hour)].append(r["delay_minutes"])
    want = [{"airport": k[0], "hour": k[1], "flights": len(v), "avg_delay": model.round1(model.mean(v))}
            for k, v in sorted(groups.items())]
    assert collect(dashboard.hourly_delay_profile(spark, world["dir"])) == want
