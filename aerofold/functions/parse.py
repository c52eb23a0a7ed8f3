"""Column expressions that decode and parse feed messages.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors and never fail on bad input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofold.schema import EVENT_SCHEMA

# from_json options: zone-less times are UTC whatever the session zone is, and
# only standard JSON and ISO-8601 date-times are accepted.
JSON_OPTIONS = {"mode": "PERMISSIVE", "timeZone": "UTC", "allowSingleQuotes": "false",
                "allowNonNumericNumbers": "false",
                "timestampFormat": "".join(f"[yyyy-MM-dd'{separator}'HH:mm:ss[.SSSSSSSSS][XXX]]" for separator in "T ")}
# A body is parsed in a list whose name and last item no body can hold, so it cannot end the list itself.
MARK = uuid.uuid4().hex
ENVELOPE = T.StructType([T.StructField(MARK, T.ArrayType(EVENT_SCHEMA))])


def body_text(value: Column) -> Column:
    """Message bytes as UTF-8 text, each invalid byte sequence becoming U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_envelope(text: Column) -> Column:
    """Parse one body against the fixed event schema, wrapped so that anything
    before or after a single JSON object shows.

    A field that does not convert (text or a fraction for the delay, junk for a
    time) is null on its own while the others survive.  Names match
    case-sensitively and extra fields are ignored.  A JSON integer in a time
    field is epoch seconds; a number in a string field becomes its text.
    """
    return F.from_json(F.concat(F.lit(f'{{"{MARK}":['), text, F.lit(f',{{"flight_id":"{MARK}"}}]}}')), ENVELOPE, JSON_OPTIONS)


def event_of(bodies: Column) -> Column:
    """The parsed event of an envelope; null unless the body was one JSON object."""
    whole = (F.size(bodies) == 2) & (F.get(bodies, F.lit(1))["flight_id"] == MARK)
    return F.when(whole, F.get(bodies, F.lit(0)))
