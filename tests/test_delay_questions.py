"""Knock-on delays, disruption episodes, rolling percentiles and forecasts against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

import model
from aerofold.operators import schedule
from aerofold.schema import TABLE_SCHEMA
from aerofold.sources import catalog

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def world(data_dir):
    feed = model.Feed(model.rows_of(catalog.table_path(data_dir, catalog.MESSAGES)))
    base = model.rows_of(catalog.table_path(data_dir, catalog.BASE))
    return {"dir": data_dir, "events": feed.accepted(), "table": list(model.upsert(base, feed.accepted()).values())}


def next_departures(table):
    out = {}
    for r in table:
        if r["actual_arrival"] and r["scheduled_arrival"] and r["actual_arrival"] > r["scheduled_arrival"] \
                and r["status"] not in ("CANCELLED", "DIVERTED"):
            after = [(d["scheduled_departure"], d["flight_id"], d["delay_category"]) for d in table
                     if d is not r and d["airline"] == r["airline"] and d["origin"] == r["destination"]
                     and d["scheduled_departure"] and d["scheduled_departure"] >= r["scheduled_arrival"]]
            time, key, category = min(after, default=(None,) * 3)
            slack = time and (time - r["actual_arrival"]) // dt.timedelta(minutes=1)
            out[r["flight_id"]] = (r["airline"], r["destination"], r["actual_arrival"], key, time, category, slack)
    return out


def episodes(table):
    out, by_origin = {}, defaultdict(list)
    for r in table:
        if r["scheduled_departure"]:
            by_origin[r["origin"]].append((r["scheduled_departure"], r["delay_category"]))
    for origin, flights in by_origin.items():
        spells: list = []
        for time, category in sorted(flights):
            if category in ("MAJOR_DELAY", "CANCELLED"):
                if not spells or time - spells[-1][-1][0] > HOUR:
                    spells.append([])
                spells[-1].append((time, category))
        for spell in spells:
            start, end = spell[0][0], spell[-1][0]
            out[origin, start] = (end, len(spell), sum(c == "CANCELLED" for _, c in spell), sum(start <= t <= end for t, _ in flights))
    return out


def keyed(df, n):
    rows = [tuple(r) for r in df.collect()]
    assert len({r[:n] for r in rows}) == len(rows)
    return {r[0] if n == 1 else r[:n]: r[n:] for r in rows}


def made_up_table():
    """Made-up flights: one hub with most departures, ties, round trips, spells over midnight, and missing times."""
    start, rows = dt.datetime(2026, 3, 1, 20), []
    for i in range(900):
        leaves = start + dt.timedelta(minutes=(i * 37) % 4000 // 20 * 20)
        arrives = None if i % 53 == 0 else leaves + dt.timedelta(minutes=40 * (i % 3))
        origin = "HUB" if i % 4 else f"A{i % 5}"
        late = ["ON_TIME", "MAJOR_DELAY", "CANCELLED", "ON_TIME", "MINOR_DELAY"][i * 7 % 5 if (i // 40) % 3 else 0]
        rows.append((i, f"F{i}", f"F{i}", f"Air{i % 3}", origin, "HUB" if i % 3 else f"A{i % 5}", origin, None if i % 41 == 0 else leaves, None,
                     arrives, arrives and arrives + dt.timedelta(minutes=i % 90 - 10), "DELAYED", i % 100, late, None, start, start))
    return rows


def test_a_hub_with_round_trips_and_spells_over_midnight(spark):
    rows = made_up_table()
    table, plain = spark.createDataFrame(rows, TABLE_SCHEMA), [dict(zip(TABLE_SCHEMA.names, r)) for r in rows]
    want = next_departures(plain)
    assert keyed(schedule.next_departures(table), 1) == want
    assert any(r["origin"] == r["destination"] and r["flight_id"] in want for r in plain)
    got = keyed(schedule.disruption_episodes(table), 2)
    assert got == episodes(plain) and any(start.date() < end[0].date() for (_, start), end in got.items())
    assert schedule.next_departures(table.limit(0)).count() == schedule.disruption_episodes(table.limit(0)).count() == 0


def check_percentiles(got, table, days):
    flights = defaultdict(list)
    for r in table:
        if r["status"] != "CANCELLED" and r["scheduled_departure"]:
            for section in ("airline", "airport"):
                flights[section, r[section], r["scheduled_departure"].date()].append(r["delay_minutes"])
    assert got.keys() == flights.keys()
    for (section, label, day), (n, *values) in got.items():
        covered = [d for back in range(days) for d in flights.get((section, label, day - dt.timedelta(days=back)), [])]
        assert n == len(covered) and values == sorted(values)
        for p, value in zip((0.5, 0.9, 0.95), values):
            assert value in covered
            assert sum(d < value for d in covered) <= (p + 0.01) * n and sum(d <= value for d in covered) >= (p - 0.01) * n
