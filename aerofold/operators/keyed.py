"""Operators on flight keys: dedupe, re-sent copies, per-key counts, plain
inserts, deletes, lookups and replay of the operator request log.

Per-key work is done with aggregates (partial per task, so a hot key becomes
one row per task before the exchange) rather than windows over raw rows.
Small request and insert tables meet the stored table through semi and anti
joins; adaptive execution broadcasts them only when their measured size is
under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofold.functions.constraints import broken_rules
from aerofold.schema import INSERT_LENGTH_RULES, INSERT_NOT_NULL, TABLE_NAMES, TABLE_SCHEMA

KEY = "flight_id"


def dedupe_last(events: DataFrame, order: str = "seq") -> DataFrame:
    """One row per key: the row with the greatest ``order``, all columns kept."""
    cols = events.columns
    return (events.groupBy(KEY)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols if c != KEY]), order).alias("r"))
            .select(*[F.col(KEY) if c == KEY else F.col("r")[c].alias(c) for c in cols]))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Groups of messages with byte-equal key and body (null equals null) seen
    more than once: msg_key, first_seq, last_seq, copies.

    Two passes keep bodies off the wire: first only a fingerprint of key and
    body (two independent hashes and the lengths) and seq are aggregated, to
    find fingerprints seen twice or more; then only the messages with such a
    fingerprint are grouped on their exact bytes.  A fingerprint collision
    can only add candidates, never merge groups, so the result is exact.
    """
    fp = F.struct(F.xxhash64("msg_key", "msg_value").alias("h1"),
                  F.hash("msg_value", "msg_key").alias("h2"),
                  F.length("msg_key").alias("lk"), F.length("msg_value").alias("lv"))
    tagged = messages.select("seq", "msg_key", "msg_value", fp.alias("fp"))
    repeated = (tagged.groupBy("fp").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select("fp"))
    candidates = tagged.join(repeated, "fp", "left_semi")
    return (candidates.groupBy("msg_key", "msg_value")
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("msg_key", "first_seq", "last_seq", "copies"))


def event_counts(accepted: DataFrame) -> DataFrame:
    """Per key: events, first and last seq, and their ingest times."""
    return (accepted.groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("events"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.min_by("ingested_at", "seq").alias("first_ingested_at"),
                 F.max_by("ingested_at", "seq").alias("last_ingested_at")))


def upsert_changes(base: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per key of the upserted table: inserted, updated or unchanged, and the
    number of accepted events (one aggregate over stored keys and events)."""
    rows = (base.select(KEY, F.lit(1).alias("in_base"), F.lit(0).alias("ev"))
            .unionByName(accepted.select(KEY, F.lit(0).alias("in_base"), F.lit(1).alias("ev"))))
    per_key = rows.groupBy(KEY).agg(F.max("in_base").alias("in_base"),
                                    F.sum("ev").cast("bigint").alias("events"))
    change = (F.when(F.col("in_base") == 0, F.lit("inserted"))
              .when(F.col("events") > 0, F.lit("updated"))
              .otherwise(F.lit("unchanged")))
    return per_key.select(KEY, change.alias("change"), "events")


def table_differences(table: DataFrame, copy: DataFrame) -> DataFrame:
    """Flights on which a copy of the stored table disagrees with it.

    finding is ``missing`` (from the copy), ``extra`` (only there) or
    ``differs``; differences names the unequal columns, null equal to null.
    The surrogate id and created_at are each side's own and not compared.
    """
    compared = [c for c in TABLE_NAMES if c not in ("id", KEY, "created_at")]
    sides = [df.select(KEY, F.struct(*compared).alias(side)) for df, side in ((table, "ours"), (copy, "theirs"))]
    unequal = F.array_compact(F.array(*[
        F.when(~F.col(f"ours.{c}").eqNullSafe(F.col(f"theirs.{c}")), F.lit(c)) for c in compared]))
    one_side = F.col("ours").isNull() | F.col("theirs").isNull()
    finding = (F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra")
               .when(F.size(unequal) > 0, "differs"))
    return (sides[0].join(sides[1], KEY, "full_outer")
            .select(KEY, finding.alias("finding"),
                    F.when(one_side, F.array().cast("array<string>")).otherwise(unequal).alias("differences"))
            .where(F.col("finding").isNotNull()))


def _request_keys(requests: DataFrame, kind: str) -> DataFrame:
    return (requests.where((F.col("request_type") == F.lit(kind)) & F.col(KEY).isNotNull())
            .select(KEY).distinct())


def delete_keys(table: DataFrame, requests: DataFrame) -> DataFrame:
    """The table without rows whose key exactly equals a delete request's key."""
    return table.join(_request_keys(requests, "delete"), KEY, "left_anti").select(*table.columns)


def lookup_keys(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows whose key exactly equals a lookup request's key, each once."""
    return table.join(_request_keys(requests, "lookup"), KEY, "left_semi").select(*table.columns)


def replay_requests(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Replay requests in (requested_at, request_id) order against the table.

    A key exists just before a request when it is stored and no delete of it
    comes earlier in that order; so ``found`` needs no sequential loop, only
    each key's first delete position.
    """
    pos = F.struct("requested_at", "request_id")
    first_delete = (requests.where((F.col("request_type") == F.lit("delete")) & F.col(KEY).isNotNull())
                    .groupBy(KEY).agg(F.min(pos).alias("first_delete")))
    stored = table.select(KEY).join(requests.select(KEY).where(F.col(KEY).isNotNull()).distinct(),
                                    KEY, "left_semi").withColumn("stored", F.lit(True))
    found = (F.coalesce(F.col("stored"), F.lit(False))
             & (F.col("first_delete").isNull() | (pos <= F.col("first_delete"))))
    return (requests.join(first_delete, KEY, "left").join(stored, KEY, "left")
            .select("request_id", "request_type", KEY, found.alias("found")))


def plan_inserts(table: DataFrame, inserts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted inserts, failed inserts) of plain inserts applied in insert_id order.

    A row fails on a null required column, a string over its limit, or a key
    that already exists (stored, or inserted by an earlier successful row).
    Sequential order reduces to: among rows that pass their own checks and
    whose key is not stored, the least insert_id per key succeeds.
    """
    checked = inserts.withColumn("reasons", broken_rules(INSERT_NOT_NULL, INSERT_LENGTH_RULES))
    ok_rows = checked.where(F.size("reasons") == 0)
    clashes = table.select(KEY).join(ok_rows.select(KEY).distinct(), KEY, "left_semi")
    fresh = ok_rows.join(clashes, KEY, "left_anti")
    cols = [c for c in inserts.columns if c != KEY]
    winners = (fresh.groupBy(KEY)
               .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), "insert_id").alias("r"))
               .select(KEY, *[F.col("r")[c].alias(c) for c in cols]))
    failed = (checked.join(winners.select("insert_id", F.lit(True).alias("won")), "insert_id", "left")
              .where(F.col("won").isNull())
              .join(clashes.withColumn("stored_key", F.lit(True)), KEY, "left")
              .select("insert_id", KEY,
                      F.when(F.size("reasons") > 0, F.array_join("reasons", ","))
                      .when(F.col("stored_key"), F.lit("duplicate_key_stored"))
                      .otherwise(F.lit("duplicate_key_earlier_insert")).alias("reason")))
    return winners, failed


def inserted_rows(winners: DataFrame, id_offset: int, created_at) -> DataFrame:
    """Stored rows of accepted inserts: id is ``id_offset + insert_id``
    (unique, above every stored id), a null delay is 0, created_at is given."""
    types = {f.name: f.dataType for f in TABLE_SCHEMA.fields}
    return winners.select(*[
        (F.lit(id_offset) + F.col("insert_id")).cast("bigint").alias(n) if n == "id"
        else created_at.cast(types[n]).alias(n) if n == "created_at"
        else F.coalesce(F.col(n), F.lit(0)).cast(types[n]).alias(n) if n == "delay_minutes"
        else F.col(n).cast(types[n]).alias(n)
        for n in TABLE_NAMES])
