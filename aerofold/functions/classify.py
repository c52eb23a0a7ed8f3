"""Delay clamping and delay classification as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerofold.schema import (CANCELLED, MAJOR_DELAY, MINOR_DELAY, MINOR_MAX, MODERATE_DELAY,
                             MODERATE_MAX, ON_TIME, UNKNOWN)


def clamp_delay(delay: Column) -> Column:
    """A null or negative delay becomes 0; larger values stay as reported."""
    return F.when(delay.isNull() | (delay < 0), F.lit(0)).otherwise(delay).cast("int")


def delay_category(status: Column, delay: Column) -> Column:
    """Category of a status and a reported delay; the first matching rule wins.

    ``CANCELLED`` (exact text) whatever the delay; then 0 is on time, 1-15
    minor, 16-30 moderate, 31 or more major.  A null or negative delay on a
    flight that is not cancelled is ``UNKNOWN``.
    """
    return (F.when(status == F.lit(CANCELLED), F.lit(CANCELLED))
            .when(delay == 0, F.lit(ON_TIME))
            .when((delay >= 1) & (delay <= MINOR_MAX), F.lit(MINOR_DELAY))
            .when((delay > MINOR_MAX) & (delay <= MODERATE_MAX), F.lit(MODERATE_DELAY))
            .when(delay > MODERATE_MAX, F.lit(MAJOR_DELAY))
            .otherwise(F.lit(UNKNOWN)))


def is_flown(status: Column) -> Column:
    """Flights that count in delay averages: status not exactly ``CANCELLED``."""
    return status.isNull() | (status != F.lit(CANCELLED))


def _q(name: str) -> str:
    return f"`{name}`"


def clamp_delay_sql(delay: str = "delay_minutes") -> str:
    """SQL text of :func:`clamp_delay` over a column name."""
    return f"CAST(CASE WHEN {_q(delay)} IS NULL OR {_q(delay)} < 0 THEN 0 ELSE {_q(delay)} END AS INT)"


def delay_category_sql(status: str = "status", delay: str | None = None, delay_sql: str | None = None) -> str:
    """SQL text of :func:`delay_category` over column names (or a delay
    expression); the same rules, built as one expression."""
    d = delay_sql or _q(delay or "delay_minutes")
    return (f"CASE WHEN {_q(status)} = '{CANCELLED}' THEN '{CANCELLED}' WHEN {d} = 0 THEN '{ON_TIME}' "
            f"WHEN {d} >= 1 AND {d} <= {MINOR_MAX} THEN '{MINOR_DELAY}' "
            f"WHEN {d} > {MINOR_MAX} AND {d} <= {MODERATE_MAX} THEN '{MODERATE_DELAY}' "
            f"WHEN {d} > {MODERATE_MAX} THEN '{MAJOR_DELAY}' ELSE '{UNKNOWN}' END")
