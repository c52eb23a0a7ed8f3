"""Column specification of flight events and of the stored flight table.

One place states every column: its type, whether an event without it is
dropped, whether the stored table forbids nulls, its length limit, and what a
later event does to it (``kept`` from the first event, ``replaced`` by the last
one).  Every other module derives its schemas and rules from these lists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False      # an event lacking it is dropped
    not_null: bool = False      # the stored table forbids null
    max_len: int | None = None  # VARCHAR(n) limit of the stored table
    on_conflict: str = "kept"   # "kept", "replaced" or "key"


STRING = T.StringType()
TS = T.TimestampType()
INT = T.IntegerType()
LONG = T.LongType()

# The 14 fields of a flight event message, in message order.
EVENT_FIELDS: list[Column] = [
    Column("flight_id", STRING, required=True, not_null=True, max_len=20, on_conflict="key"),
    Column("flight_number", STRING, required=True, not_null=True, max_len=20),
    Column("airline", STRING, not_null=True, max_len=50),
    Column("origin", STRING, required=True, not_null=True, max_len=10),
    Column("destination", STRING, required=True, not_null=True, max_len=10),
    Column("airport", STRING, not_null=True, max_len=10),
    Column("scheduled_departure", TS),
    Column("actual_departure", TS, on_conflict="replaced"),
    Column("scheduled_arrival", TS),
    Column("actual_arrival", TS, on_conflict="replaced"),
    Column("status", STRING, required=True, not_null=True, max_len=20, on_conflict="replaced"),
    Column("delay_minutes", INT, not_null=True, on_conflict="replaced"),
    Column("weather_condition", STRING, max_len=50, on_conflict="replaced"),
    Column("timestamp", TS, required=True, not_null=True, on_conflict="replaced"),
]

EVENT_NAMES = [c.name for c in EVENT_FIELDS]
REQUIRED_FIELDS = [c.name for c in EVENT_FIELDS if c.required]

EVENT_SCHEMA = T.StructType([T.StructField(c.name, c.dtype, True) for c in EVENT_FIELDS])

# Raw feed: one row per message as it arrived.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", LONG, False),
    T.StructField("msg_key", T.BinaryType(), True),
    T.StructField("msg_value", T.BinaryType(), True),
    T.StructField("ingested_at", TS, False),
])

# The stored flight table, columns in stored order.
TABLE_COLUMNS: list[Column] = [
    Column("id", LONG, not_null=True),
    Column("flight_id", STRING, not_null=True, max_len=20, on_conflict="key"),
    Column("flight_number", STRING, not_null=True, max_len=20),
    Column("airline", STRING, not_null=True, max_len=50),
    Column("origin", STRING, not_null=True, max_len=10),
    Column("destination", STRING, not_null=True, max_len=10),
    Column("airport", STRING, not_null=True, max_len=10),
    Column("scheduled_departure", TS),
    Column("actual_departure", TS, on_conflict="replaced"),
    Column("scheduled_arrival", TS),
    Column("actual_arrival", TS, on_conflict="replaced"),
    Column("status", STRING, not_null=True, max_len=20, on_conflict="replaced"),
    Column("delay_minutes", INT, not_null=True, on_conflict="replaced"),
    Column("delay_category", STRING, not_null=True, max_len=20, on_conflict="replaced"),
    Column("weather_condition", STRING, max_len=50, on_conflict="replaced"),
    Column("event_timestamp", TS, not_null=True, on_conflict="replaced"),
    Column("created_at", TS, not_null=True),
]

TABLE_NAMES = [c.name for c in TABLE_COLUMNS]
TABLE_SCHEMA = T.StructType([T.StructField(c.name, c.dtype, not c.not_null) for c in TABLE_COLUMNS])

# Columns a later event overwrites, nulls included.
REPLACED = [c.name for c in TABLE_COLUMNS if c.on_conflict == "replaced"]
# Columns fixed by the first insert of a key (id and created_at included).
KEPT = [c.name for c in TABLE_COLUMNS if c.on_conflict == "kept"]

# Columns a plain insert supplies: everything but id and created_at.
INSERTABLE = [n for n in TABLE_NAMES if n not in ("id", "created_at")]

# Event field order for rules that list broken not-null and length limits of
# an incoming event: the two optional-but-not-null fields first, then lengths.
EVENT_NULL_RULES = ["airline", "airport"]
EVENT_LENGTH_RULES = [(c.name, c.max_len) for c in EVENT_FIELDS if c.max_len is not None]

# Length limits and not-null columns of a plain insert into the stored table.
INSERT_NOT_NULL = [c.name for c in TABLE_COLUMNS
                   if c.not_null and c.name not in ("id", "created_at", "delay_minutes")]
INSERT_LENGTH_RULES = [(c.name, c.max_len) for c in TABLE_COLUMNS if c.max_len is not None]

# Delay categories, and the status text that marks a cancelled flight.
CANCELLED = "CANCELLED"
ON_TIME = "ON_TIME"
MINOR_DELAY = "MINOR_DELAY"
MODERATE_DELAY = "MODERATE_DELAY"
MAJOR_DELAY = "MAJOR_DELAY"
UNKNOWN = "UNKNOWN"
DELAY_CATEGORIES = [MINOR_DELAY, MODERATE_DELAY, MAJOR_DELAY]
# Upper bounds, in minutes, of the minor and moderate delay bands.
MINOR_MAX = 15
MODERATE_MAX = 30

# Hand-entered inserts: insert_id, then the insertable columns of the table.
INSERT_SCHEMA = T.StructType([T.StructField("insert_id", LONG, True)]
                             + [T.StructField(f.name, f.dataType, True) for f in TABLE_SCHEMA.fields
                                if f.name in INSERTABLE])

# Operator lookups and deletions by key.
KEY_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", LONG, True),
    T.StructField("request_type", STRING, True),
    T.StructField("flight_id", STRING, True),
    T.StructField("requested_at", TS, True),
])
