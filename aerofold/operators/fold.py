"""The keyed fold that turns events into one current row per flight.

A *fold row* is a partial state for one key: ``first_ord`` and ``last_ord``
bound the events it summarises, ``kept`` holds the columns fixed by the first
event and ``repl`` the columns set by the last one.  An event is a fold row
whose two bounds are its own order value; a stored row is a fold row whose
bounds are below every event, so its kept columns win and its replaced columns
lose to any event.

Merging fold rows takes ``kept`` at the least ``first_ord`` and ``repl`` at
the greatest ``last_ord``.  That merge is associative, commutative and
idempotent, so one aggregate serves a backfill, an incremental upsert of a
micro-batch, the streaming state and compaction, and the result does not
depend on how the feed is split or replayed.

Physically it is one partial aggregate per task (which collapses a hot key to
one row per task before anything moves), one exchange on ``flight_id`` and a
final aggregate.  No window over the raw events is needed, so a key that holds
a large share of the feed never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofold.schema import KEPT, REPLACED, TABLE_NAMES, TABLE_SCHEMA

KEY = "flight_id"
# Order value of stored rows: below every event position.
STORED_ORDER = -(2 ** 63)

_TYPES = {f.name: f.dataType for f in TABLE_SCHEMA.fields}


# Event columns that fill the stored columns of another name.
_FROM_EVENT = {"event_timestamp": "timestamp", "created_at": "ingested_at", "id": "seq"}


def _same(name: str) -> str:
    return name


def _from_event(name: str) -> str:
    return _FROM_EVENT.get(name, name)


def _struct_sql(names: list[str], source=_same) -> str:
    """SQL text of a struct of stored columns taken from ``source(name)``."""
    return "named_struct(" + ", ".join(
        f"'{n}', CAST(`{source(n)}` AS {_TYPES[n].simpleString()})" for n in names) + ")"


def events_to_fold_rows(events: DataFrame, order: Column | None = None) -> DataFrame:
    """Fold rows of accepted classified events.

    ``order`` decides first and last (arrival position ``seq`` by default);
    ``id`` is the first event's seq and ``created_at`` its ``ingested_at``.
    """
    order = F.col("seq") if order is None else order
    return events.select(F.col(KEY), order.alias("first_ord"), order.alias("last_ord"),
                         F.expr(_struct_sql(KEPT, _from_event)).alias("kept"),
                         F.expr(_struct_sql(REPLACED, _from_event)).alias("repl"))


def table_to_fold_rows(table: DataFrame, order_type: str = "bigint") -> DataFrame:
    """Fold rows of stored table rows: they precede every event."""
    lowest = F.lit(STORED_ORDER).cast("bigint")
    if order_type != "bigint":
        raise ValueError("stored rows only combine with arrival order")
    return table.select(F.col(KEY), lowest.alias("first_ord"), lowest.alias("last_ord"),
                        F.expr(_struct_sql(KEPT)).alias("kept"), F.expr(_struct_sql(REPLACED)).alias("repl"))


def merge_fold_rows(rows: DataFrame) -> DataFrame:
    """Merge fold rows to one per key (the associative fold step)."""
    return (rows.groupBy(KEY)
            .agg(F.min("first_ord").alias("first_ord"),
                 F.max("last_ord").alias("last_ord"),
                 F.min_by("kept", "first_ord").alias("kept"),
                 F.max_by("repl", "last_ord").alias("repl")))


def stored_columns() -> list[str]:
    """SQL text of the 17 stored columns, in stored order, taken from a fold row."""
    return [KEY if n == KEY else f"{'kept' if n in KEPT else 'repl'}.`{n}` AS `{n}`" for n in TABLE_NAMES]


def fold_rows_to_table(folded: DataFrame) -> DataFrame:
    """The stored table of merged fold rows."""
    return folded.selectExpr(*stored_columns())


def current_state(events: DataFrame, order: Column | None = None) -> DataFrame:
    """One current row per flight from accepted events alone, as a fresh table."""
    return fold_rows_to_table(merge_fold_rows(events_to_fold_rows(events, order)))


def upsert(table: DataFrame, events: DataFrame) -> DataFrame:
    """The stored table upserted with accepted events, by arrival order.

    New keys are inserted from their first event; known keys keep id,
    created_at and the kept columns and take the replaced columns, nulls
    included, from their last event.  No stored row is dropped.
    """
    rows = table_to_fold_rows(table).unionByName(events_to_fold_rows(events))
    return fold_rows_to_table(merge_fold_rows(rows))


def state_by_event_time(events: DataFrame) -> DataFrame:
    """As current_state, but first and last by event time, then seq."""
    return current_state(events, F.struct(F.col("timestamp"), F.col("seq")))
