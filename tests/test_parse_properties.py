"""Random message bodies: Spark's parse equals the plain-Python model.

The bodies are made up by the test: random field values of every JSON type,
wrong-case names, extra fields, leading white space or byte-order marks,
truncation and invalid bytes."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model
from aerofold.operators import ingest
from aerofold.schema import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 3, 1)

times = st.one_of(
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2090, 1, 1)).map(
        lambda t: t.isoformat()),
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2090, 1, 1)).map(
        lambda t: t.strftime("%Y-%m-%d %H:%M:%S")),
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2090, 1, 1)).map(
        lambda t: t.strftime("%Y-%m-%dT%H:%M:%S.%fZ")),
    st.tuples(st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2090, 1, 1)),
              st.sampled_from(["+05:30", "-03:00", "+00:00"])).map(
        lambda p: p[0].strftime("%Y-%m-%dT%H:%M:%S") + p[1]),
    st.integers(min_value=0, max_value=4_000_000_000),
    st.sampled_from(["TBD", "", "junk", "N/A", "2026-13-45T99:00:00"]),
    st.none(),
)
texts = st.one_of(st.text(max_size=30), st.integers(min_value=-10**6, max_value=10**6), st.none(),
                  st.sampled_from(["ON_TIME", "DELAYED", "CANCELLED", " DELAYED", "cancelled"]))
delays = st.one_of(st.integers(min_value=-10**10, max_value=10**10), st.none(),
                   st.sampled_from(["22", 22.5, 22.0, 0.0, True]))


@st.composite
def bodies(draw):
    obj = {}
    for f in model.EVENT_FIELDS:
        if draw(st.integers(0, 9)) == 0:
            continue
        name = f.upper() if draw(st.integers(0, 19)) == 0 else f
        if f in model.TIME_FIELDS:
            obj[name] = draw(times)
        elif f == "delay_minutes":
            obj[name] = draw(delays)
        else:
            obj[name] = draw(texts)
    if draw(st.booleans()):
        obj["gate"] = draw(st.text(max_size=5))
    raw = json.dumps(obj, ensure_ascii=draw(st.booleans()), indent=draw(st.sampled_from([None, 2])))
    data = raw.encode("utf-8")
    damage = draw(st.integers(0, 14))
    if damage == 0:
        data = data[: draw(st.integers(0, len(data)))]
    elif damage == 1:
        data = b"\xef\xbb\xbf" + data
    elif damage == 2:
        data = b" \n\t" + data
    elif damage == 3:
        data = data.replace(b'"', b'"\xff\xfe', 1) if b'": "' in data else data
    elif damage == 4:
        data = None
    return data


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(bodies(), min_size=1, max_size=40))
def test_parse_matches_model(spark, batch):
    rows = [(i, b"k", b, T0) for i, b in enumerate(batch)]
    got = {r.seq: r.asDict() for r in ingest.parse_events(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    for i, b in enumerate(batch):
        _, want = model.parse_message(b)
        assert {k: got[i][k] for k in model.EVENT_FIELDS} == want, b


GOOD = '{"flight_id": "K1", "timestamp": "2026-04-14T10:00:00"}'


@pytest.mark.parametrize("body", [GOOD + " xyz", GOOD + GOOD, GOOD + "," + GOOD, GOOD + "}", GOOD.replace('"', "'"), f"[{GOOD}]",
                                  GOOD.replace('"K1"', '"K\n1"'), '{"delay_minutes": NaN}', "", "null", "7", GOOD[:-1],
                                  GOOD + '],"end":1,"x":[', GOOD + '],"bodies":[' + GOOD])
def test_only_one_json_object_is_an_event(spark, body):
    feed = spark.createDataFrame([(1, b"k", body.encode(), T0)], MESSAGE_SCHEMA)
    (row,) = ingest.parse_events(feed).collect()
    assert not any(row[f] is not None for f in model.EVENT_FIELDS)
    (dropped,) = ingest.dropped_messages(feed).collect()
    assert (dropped.reason, dropped.missing) == ("malformed", [])


@pytest.mark.parametrize("time", ["2026-04-14", "2026", "2026-04", "2026-4-1 1:2:3", "10:00:00", "2026-04-14T10:00:00 Europe/Paris",
                                  "2026-04-14T10:00:00[UTC]", "T10:00:00", "2026-04-1410:00:00", "2026-04-14T 10:00:00", "2026-04-14 T10:00:00", "Z", "+05:30", ".5"])
def test_only_iso_date_times_are_times(spark, time):
    body = json.dumps({"flight_id": "K1", "timestamp": time}).encode()
    (row,) = ingest.parse_events(spark.createDataFrame([(1, b"k", body, T0)], MESSAGE_SCHEMA)).collect()
    assert (row.flight_id, row.timestamp) == ("K1", None)
