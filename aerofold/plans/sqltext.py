"""Fragments of reference SQL (DuckDB dialect) that state the feed rules over
the tables registered as views under their names.

The plan modules build their reference queries from these fragments; tests
run them in DuckDB and compare the results with the Spark queries.
"""

from __future__ import annotations

STRING_FIELDS = ["flight_id", "flight_number", "airline", "origin", "destination", "airport",
                 "status", "weather_condition"]
TIME_FIELDS = ["scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival", "timestamp"]
EVENT_FIELDS = ["flight_id", "flight_number", "airline", "origin", "destination", "airport",
                "scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival",
                "status", "delay_minutes", "weather_condition", "timestamp"]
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

# Bytes that never occur in UTF-8; each becomes U+FFFD (EF BF BD).
NEVER_UTF8 = "'C0','C1','F5','F6','F7','F8','F9','FA','FB','FC','FD','FE','FF'"
ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def _q(name: str) -> str:
    return f'"{name}"'


def _string(field: str) -> str:
    p = f"'$.{field}'"
    return (f"CASE WHEN is_object THEN CASE json_type(body, {p}) WHEN 'VARCHAR' THEN json_extract_string(body, {p}) "
            f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, {p}) AS VARCHAR) END END AS {_q(field)}")


def _time(field: str) -> str:
    p = f"'$.{field}'"
    s = f"json_extract_string(body, {p})"
    text = (f"CASE WHEN regexp_matches({s}, '{ISO_TIME}') THEN TRY_CAST(CASE WHEN regexp_matches({s}, '{ZONE}') "
            f"THEN {s} ELSE {s} || '+00:00' END AS TIMESTAMPTZ) END")
    return (f"CASE WHEN is_object THEN CASE json_type(body, {p}) WHEN 'VARCHAR' THEN {text} "
            f"WHEN 'BIGINT' THEN to_timestamp(CAST({s} AS BIGINT)) "
            f"WHEN 'UBIGINT' THEN to_timestamp(CAST({s} AS BIGINT)) END END AS {_q(field)}")


def _delay() -> str:
    p = "'$.delay_minutes'"
    s = f"json_extract_string(body, {p})"
    return (f"CASE WHEN is_object AND json_type(body, {p}) IN ('BIGINT', 'UBIGINT') "
            f"AND TRY_CAST({s} AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST({s} AS INTEGER) END AS delay_minutes")


def _field(f: str) -> str:
    if f in TIME_FIELDS:
        return _time(f)
    if f == "delay_minutes":
        return _delay()
    return _string(f)


def category(status: str, delay: str) -> str:
    return (f"CASE WHEN {status} = 'CANCELLED' THEN 'CANCELLED' WHEN {delay} = 0 THEN 'ON_TIME' "
            f"WHEN {delay} BETWEEN 1 AND 15 THEN 'MINOR_DELAY' WHEN {delay} BETWEEN 16 AND 30 THEN 'MODERATE_DELAY' "
            f"WHEN {delay} > 30 THEN 'MAJOR_DELAY' ELSE 'UNKNOWN' END")


def round1(total: str, count: str) -> str:
    """Exact half-up (away from zero) rounding of total/count to one decimal."""
    return (f"CAST(CASE WHEN ({count}) = 0 THEN NULL ELSE sign({total}) * "
            f"floor((20 * abs(CAST({total} AS HUGEINT)) + ({count})) / (2 * ({count}))) / 10.0 END AS DOUBLE)")


def flown_avg1(delay: str = "delay_minutes", status: str = "status") -> str:
    flown = f"{status} <> 'CANCELLED'"
    return round1(f"coalesce(sum({delay}) FILTER (WHERE {flown}), 0)", f"count(*) FILTER (WHERE {flown})")


def utc(ts: str) -> str:
    return f"TIMESTAMPTZ '{ts}'"


def parsed_ctes(messages: str = "flight_messages") -> str:
    """CTEs bodies, objects, parsed, classified, accepted, violations."""
    decoded = ("coalesce(try(decode(msg_value)), try(decode(from_hex(array_to_string(list_transform("
               "range(0, octet_length(msg_value)), lambda i: CASE WHEN substr(hex(msg_value), 2 * i + 1, 2) "
               f"IN ({NEVER_UTF8}) THEN 'EFBFBD' ELSE substr(hex(msg_value), 2 * i + 1, 2) END), '')))))")
    fields = ",\n    ".join(_field(f) for f in EVENT_FIELDS)
    required = " AND ".join(f"{_q(c)} IS NOT NULL" for c in REQUIRED)
    missing = ", ".join(f"CASE WHEN {_q(c)} IS NULL THEN '{c}' END" for c in REQUIRED)
    checks = ["CASE WHEN airline IS NULL THEN 'airline_null' END",
              "CASE WHEN airport IS NULL THEN 'airport_null' END"]
    checks += [f"CASE WHEN length({c}) > {n} THEN '{c}_too_long' END" for c, n in LENGTHS]
    clamp = "CASE WHEN delay_minutes IS NULL OR delay_minutes < 0 THEN 0 ELSE delay_minutes END"
    event_cols = ", ".join(_q(f) for f in EVENT_FIELDS if f != "delay_minutes")
    return f"""bodies AS (
  SELECT seq, ingested_at, msg_value, CASE WHEN msg_value IS NOT NULL THEN {decoded} END AS body
  FROM {messages}
),
objects AS (
  SELECT *, CASE WHEN body IS NULL THEN FALSE
                 WHEN NOT regexp_matches(body, '^[ \\t\\n\\r]*[{{]') THEN FALSE
                 WHEN NOT json_valid(body) THEN FALSE
                 ELSE json_type(body) = 'OBJECT' END AS is_object
  FROM bodies
),
parsed AS (
  SELECT seq, ingested_at, msg_value, is_object,
    {fields}
  FROM objects
),
outcomes AS (
  SELECT seq, msg_value, is_object,
         list_filter([{missing}], lambda x: x IS NOT NULL) AS missing
  FROM parsed
),
classified AS (
  SELECT seq, ingested_at, {event_cols}, CAST({clamp} AS INTEGER) AS delay_minutes,
         {category('status', clamp)} AS delay_category
  FROM parsed WHERE {required}
),
checked AS (
  SELECT *, list_filter([{", ".join(checks)}], lambda x: x IS NOT NULL) AS reasons FROM classified
),
accepted AS (SELECT * EXCLUDE (reasons) FROM checked WHERE len(reasons) = 0),
violations AS (SELECT seq, flight_id, reasons FROM checked WHERE len(reasons) > 0)"""


def upsert_ctes(events: str = "accepted", base: str | None = "flights_base", name: str = "upserted") -> str:
    """CTEs fold_rows and ``name``: the base upserted with events by arrival."""
    kept_ev = ", ".join(f"{c} := {'seq' if c == 'id' else 'ingested_at' if c == 'created_at' else _q(c)}"
                        for c in KEPT)
    repl_ev = ", ".join(f"{c} := {_q('timestamp') if c == 'event_timestamp' else _q(c)}" for c in REPLACED)
    parts = [f"SELECT flight_id, seq AS ord, struct_pack({kept_ev}) AS kept, struct_pack({repl_ev}) AS repl "
             f"FROM {events}"]
    if base:
        kept_b = ", ".join(f"{c} := {_q(c)}" for c in KEPT)
        repl_b = ", ".join(f"{c} := {_q(c)}" for c in REPLACED)
        parts.insert(0, f"SELECT flight_id, CAST(-9223372036854775808 AS BIGINT) AS ord, "
                        f"struct_pack({kept_b}) AS kept, struct_pack({repl_b}) AS repl FROM {base}")
    cols = ", ".join("flight_id" if c == "flight_id" else f"{'k' if c in KEPT else 'r'}.{c} AS {_q(c)}"
                     for c in TABLE)
    return f"""fold_rows_{name} AS (
  {" UNION ALL ".join(parts)}
),
{name} AS (
  SELECT {cols}
  FROM (SELECT flight_id, arg_min(kept, ord) AS k, arg_max(repl, ord) AS r FROM fold_rows_{name} GROUP BY flight_id)
)"""


def with_feed(select: str, messages: str = "flight_messages") -> str:
    """A query over the parsed feed CTEs."""
    return f"WITH {parsed_ctes(messages)}\n{select}"


def with_table(select: str) -> str:
    """A query over ``upserted``: flights_base upserted with the whole feed."""
    return f"WITH {parsed_ctes()},\n{upsert_ctes()}\n{select}"


def kpi_select(source: str, group: str | None = None) -> str:
    """The six headline figures over ``source`` (optionally per group)."""
    key = f"{group}, " if group else ""
    tail = f" GROUP BY {group} ORDER BY {group}" if group else ""
    on_time = "count(*) FILTER (WHERE delay_category = 'ON_TIME')"
    return (f"SELECT {key}CAST(count(*) AS BIGINT) AS total_flights, "
            "CAST(count(*) FILTER (WHERE delay_category IN ('MINOR_DELAY', 'MODERATE_DELAY', 'MAJOR_DELAY')) "
            "AS BIGINT) AS delayed_flights, "
            "CAST(count(*) FILTER (WHERE status = 'CANCELLED') AS BIGINT) AS cancelled_flights, "
            f"CAST({on_time} AS BIGINT) AS on_time_flights, "
            f"{round1(f'100 * {on_time}', 'count(*)')} AS on_time_pct, "
            f"{flown_avg1()} AS avg_delay FROM {source}{tail}")


EVENT_TIMES = ["ingested_at", "scheduled_departure", "actual_departure", "scheduled_arrival",
               "actual_arrival", "timestamp"]
TABLE_TIMES = ["scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival",
               "event_timestamp", "created_at"]


def naive_utc(sql: str, columns: list[str]) -> str:
    """Wrap a query so that its timestamp ``columns`` come out as zone-less
    UTC timestamps, the form Spark returns for them in a UTC session."""
    repl = ", ".join(f"timezone('UTC', {_q(c)}) AS {_q(c)}" for c in columns)
    return f"SELECT * REPLACE ({repl}) FROM (\n{sql}\n) AS q"
