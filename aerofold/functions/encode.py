"""Encode flight rows as keyed JSON event messages, the inverse of parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerofold.schema import EVENT_NAMES

# Six fraction digits and no zone; times are written in UTC.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": TIME_FORMAT, "timeZone": "UTC"}


def event_body(source_names: dict[str, str] | None = None) -> Column:
    """UTF-8 bytes of one compact JSON object with the 14 event fields in order.

    ``source_names`` maps an event field to the column it is taken from
    (``timestamp`` comes from ``event_timestamp`` for stored rows).  Nulls are
    written as ``null``; non-ASCII text is written as UTF-8, not escaped.
    """
    source_names = source_names or {}
    fields = [F.col(source_names.get(n, n)).alias(n) for n in EVENT_NAMES]
    return F.encode(F.to_json(F.struct(*fields), JSON_WRITE_OPTIONS), "UTF-8")


def event_key(flight_id: Column) -> Column:
    """The message key: flight_id as UTF-8 bytes."""
    return F.encode(flight_id, "UTF-8")
