"""A plain-Python model of the feed rules, used as a brute-force oracle.

It follows the written rules one message and one event at a time, with no
Spark, so the Spark jobs can be checked against it on whole tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
EVENT_FIELDS = ["flight_id", "flight_number", "airline", "origin", "destination", "airport",
                "scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival",
                "status", "delay_minutes", "weather_condition", "timestamp"]
TIME_FIELDS = {"scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival", "timestamp"}
REQUIRED = ["flight_id", "flight_number", "origin", "destination", "status", "timestamp"]
LENGTHS = [("flight_id", 20), ("flight_number", 20), ("airline", 50), ("origin", 10),
           ("destination", 10), ("airport", 10), ("status", 20), ("weather_condition", 50)]
KEPT = ["id", "flight_number", "airline", "origin", "destination", "airport",
        "scheduled_departure", "scheduled_arrival", "created_at"]
REPLACED = ["actual_departure", "actual_arrival", "status", "delay_minutes", "delay_category",
            "weather_condition", "event_timestamp"]
TABLE = ["id", "flight_id", "flight_number", "airline", "origin", "destination", "airport",
         "scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival", "status",
         "delay_minutes", "delay_category", "weather_condition", "event_timestamp", "created_at"]
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?$")


def naive(t):
    """Aware UTC datetime to the naive UTC form Spark collects in a UTC session."""
    if t is None:
        return None
    return t.astimezone(UTC).replace(tzinfo=None) if t.tzinfo else t


def parse_time(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=v)
    if not isinstance(v, str):
        return None
    m = ISO.match(v)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    micros = int((frac or "0")[:6].ljust(6, "0"))
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return json.dumps(v)


def _not_json(name):
    """NaN and the infinities, which Python would read, are no JSON."""
    raise ValueError(name)


def parse_message(value: bytes | None):
    """(outcome, fields): outcome is null_body, malformed or parsed."""
    empty = {f: None for f in EVENT_FIELDS}
    if value is None:
        return "null_body", empty
    text = value.decode("utf-8", errors="replace")
    if not text.lstrip(" \t\n\r").startswith("{"):
        return "malformed", empty
    try:
        obj = json.loads(text, parse_constant=_not_json)
    except ValueError:
        return "malformed", empty
    if not isinstance(obj, dict):
        return "malformed", empty
    out = {}
    for f in EVENT_FIELDS:
        v = obj.get(f)
        if f in TIME_FIELDS:
            out[f] = parse_time(v)
        elif f == "delay_minutes":
            ok = isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
            out[f] = v if ok else None
        else:
            out[f] = as_text(v)
    return "parsed", out


def category(status, delay):
    if status == "CANCELLED":
        return "CANCELLED"
    if delay is None or delay < 0:
        return "UNKNOWN"
    if delay == 0:
        return "ON_TIME"
    if delay <= 15:
        return "MINOR_DELAY"
    if delay <= 30:
        return "MODERATE_DELAY"
    return "MAJOR_DELAY"


def reasons(ev):
    out = [f"{c}_null" for c in ("airline", "airport") if ev[c] is None]
    out += [f"{c}_too_long" for c, n in LENGTHS if ev[c] is not None and len(ev[c]) > n]
    return out


class Feed:
    """Every message of a feed table run through the rules."""

    def __init__(self, messages: list[dict]):
        self.rows = []
        for m in sorted(messages, key=lambda r: r["seq"]):
            outcome, ev = parse_message(m["msg_value"])
            missing = [f for f in REQUIRED if ev[f] is None] if outcome == "parsed" else []
            row = {"seq": m["seq"], "ingested_at": naive(m["ingested_at"]), **ev,
                   "missing": missing, "outcome": outcome, "raw_delay": ev["delay_minutes"]}
            if outcome == "parsed":
                if missing:
                    row["outcome"] = "missing_required"
                else:
                    d = ev["delay_minutes"]
                    row["delay_minutes"] = 0 if d is None or d < 0 else d
                    row["delay_category"] = category(ev["status"], row["delay_minutes"])
                    row["reasons"] = reasons(row)
                    row["outcome"] = "rejected" if row["reasons"] else "accepted"
            self.rows.append(row)

    def accepted(self):
        return [r for r in self.rows if r["outcome"] == "accepted"]

    def classified(self):
        return [r for r in self.rows if r["outcome"] in ("accepted", "rejected")]


def base_rows(base: list[dict]) -> dict:
    return {r["flight_id"]: {k: naive(r[k]) if isinstance(r[k], dt.datetime) else r[k] for k in TABLE}
            for r in base}


def upsert(base: list[dict], events: list[dict]) -> dict:
    """INSERT ... ON CONFLICT, one event at a time in arrival order."""
    table = base_rows(base)
    for e in sorted(events, key=lambda r: r["seq"]):
        vals = {"id": e["seq"], "flight_id": e["flight_id"], "created_at": e["ingested_at"],
                "event_timestamp": e["timestamp"]}
        for c in TABLE:
            if c not in vals:
                vals[c] = e[c]
        if e["flight_id"] in table:
            row = table[e["flight_id"]]
            for c in REPLACED:
                row[c] = vals[c]
        else:
            table[e["flight_id"]] = vals
    return table


def round1(x):
    """Half-up rounding to one decimal of an exact mean sum/n."""
    if x is None:
        return None
    s, n = x
    if n == 0:
        return None
    from fractions import Fraction
    q = Fraction(s, n) * 10
    r = math.floor(abs(q) + Fraction(1, 2))
    return (r if q >= 0 else -r) / 10


def mean(values):
    values = list(values)
    return (sum(values), len(values)) if values else None


def kpis(rows: list[dict]) -> dict:
    total = len(rows)
    on_time = sum(r["delay_category"] == "ON_TIME" for r in rows)
    flown = [r["delay_minutes"] for r in rows if r["status"] != "CANCELLED"]
    return {
        "total_flights": total,
        "delayed_flights": sum(r["delay_category"] in ("MINOR_DELAY", "MODERATE_DELAY", "MAJOR_DELAY")
                               for r in rows),
        "cancelled_flights": sum(r["status"] == "CANCELLED" for r in rows),
        "on_time_flights": on_time,
        "on_time_pct": round1((100 * on_time, total)) if total else None,
        "avg_delay": round1(mean(flown)),
    }


def by_key_mean(rows, *keys):
    groups = defaultdict(list)
    for r in rows:
        if r["status"] != "CANCELLED":
            groups[tuple(r[k] for k in keys)].append(r["delay_minutes"])
    return {k: (round1(mean(v)), len(v)) for k, v in groups.items()}


def counts(values) -> Counter:
    return Counter(values)


def rows_of(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()
