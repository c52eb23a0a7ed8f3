"""Turns of conversations in one order that does not need their whole texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_place(turns: DataFrame) -> DataFrame:
    """Add ``place`` and ``digest`` to rows with ``turn``, ``role`` and ``text``, none of the last two null.

    ``place`` sorts by turn, nulls first, then by role and text (its first
    characters, then its digest), so that rows sort alike wherever they are.
    ``digest`` is equal exactly for equal role and text.
    """
    role, text = F.col("role"), F.col("text")
    digest: Column = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    return turns.withColumn("digest", digest).withColumn(
        "place", F.struct(F.col("turn").cast("long").alias("turn"), role.alias("role"),
                          F.substring(text, 1, 32).alias("start"), F.col("digest").alias("digest")))
