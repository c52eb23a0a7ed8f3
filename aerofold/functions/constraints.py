"""Stored-table rules (not-null and length limits) as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def broken_rules_sql(null_rules: list[str], length_rules: list[tuple[str, int]]) -> str:
    """SQL text of the array of broken rule codes in rule order:
    ``<col>_null`` then ``<col>_too_long``.  Lengths count Unicode characters;
    an empty array means the row is fine."""
    checks = [f"CASE WHEN `{c}` IS NULL THEN '{c}_null' END" for c in null_rules]
    checks += [f"CASE WHEN char_length(`{c}`) > {n} THEN '{c}_too_long' END" for c, n in length_rules]
    return f"array_compact(array({', '.join(checks)}))"


def broken_rules(null_rules: list[str], length_rules: list[tuple[str, int]]) -> Column:
    """Array of broken rule codes in rule order (see :func:`broken_rules_sql`)."""
    return F.expr(broken_rules_sql(null_rules, length_rules))
