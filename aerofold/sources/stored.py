"""The stored flight table: Parquet versions plus per-batch increments.

Layout of a table location ``L``::

    L/_log/000000000001.json         commit log; the greatest number is current
    L/versions/<id>/                 a full version: one fold row per flight
    L/batches/<stream>/<batch>/<attempt>/state       folded increment of a batch
    L/batches/<stream>/<batch>/<attempt>/quarantine  its rule-breaking events
    L/_batches/<stream>/<batch>.json marks the one attempt that counts, with
                                     the batch's row counts
    L/_deletes/                      deletions that operators asked for, if streamed
    L/stats/<id>/                    column statistics of a compacted version

A location that holds a plain Parquet table (no ``_log``) is read as a table
of stored rows as it is.  An existing Parquet table can also be adopted as
the first version by reference: the log records its path and it is only read.

A version or a batch becomes visible only when its small marker file is
created, and creating it fails if it exists, so every change is all or
nothing and a replayed batch finds its marker and writes nothing.  Nothing is
overwritten or deleted: a failed attempt leaves an orphan folder that no
reader looks at, and the previous version stays readable after a switch.

Rows are stored as fold rows flattened to the 17 table columns plus
``first_ord`` and ``last_ord``, so that merging any mix of versions and
increments again gives the same table (see :mod:`aerofold.operators.fold`).
"""

from __future__ import annotations

import json
import os
import uuid
from bisect import bisect_right

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerofold.operators.fold import (KEY, STORED_ORDER, fold_rows_to_table,
                                     merge_fold_rows)
from aerofold.schema import KEPT, REPLACED, TABLE_NAMES, TABLE_SCHEMA
from aerofold.sources import fs

ORD_COLUMNS = ["first_ord", "last_ord"]


def _log_dir(location: str) -> str:
    return os.path.join(location, "_log")


def _marker_dir(location: str, stream: str) -> str:
    return os.path.join(location, "_batches", stream)


def _batch_dir(location: str, stream: str, batch_id: int, attempt: str) -> str:
    return os.path.join(location, "batches", stream, f"{batch_id:012d}", attempt)


def flatten(fold_rows: DataFrame) -> DataFrame:
    """Merged fold rows as stored rows: 17 table columns and the two bounds."""
    cols = [F.col(KEY) if n == KEY else (F.col("kept")[n] if n in KEPT else F.col("repl")[n]).alias(n)
            for n in TABLE_NAMES]
    return fold_rows.select(*cols, *ORD_COLUMNS)


def unflatten(stored: DataFrame) -> DataFrame:
    """Fold rows of stored rows (plain tables get the stored-row bounds)."""
    cols = stored.columns
    lowest = F.lit(STORED_ORDER).cast("bigint")
    first = F.col("first_ord") if "first_ord" in cols else lowest
    last = F.col("last_ord") if "last_ord" in cols else lowest
    return stored.select(F.col(KEY), first.alias("first_ord"), last.alias("last_ord"),
                         F.struct(*[F.col(n) for n in KEPT]).alias("kept"),
                         F.struct(*[F.col(n) for n in REPLACED]).alias("repl"))


def commits(spark: SparkSession, location: str) -> list[int]:
    return sorted(int(n.split(".")[0]) for n in fs.list_files(spark, _log_dir(location))
                  if n.endswith(".json"))


def current_commit(spark: SparkSession, location: str) -> dict | None:
    numbers = commits(spark, location)
    if not numbers:
        return None
    text = fs.read_text(spark, os.path.join(_log_dir(location), f"{numbers[-1]:012d}.json"))
    info = json.loads(text)
    info["number"] = numbers[-1]
    return info


def version_number(spark: SparkSession, location: str) -> int:
    """Number of the current version, 0 before the first."""
    return max(commits(spark, location), default=0)


def is_plain_table(spark: SparkSession, location: str) -> bool:
    """A Parquet table written by other means, without a commit log."""
    return current_commit(spark, location) is None and fs.exists(spark, location)


def _version_path(location: str, info: dict) -> str:
    """Versions are stored relative to the table; an adopted one is absolute."""
    base = info["base"]
    return base if "://" in base or os.path.isabs(base) or base.startswith("file:") else os.path.join(location, base)


def table_exists(spark: SparkSession, location: str) -> bool:
    """True when the location holds a stored table or a plain Parquet table."""
    if current_commit(spark, location) is not None:
        return True
    if not fs.exists(spark, location):
        return False
    names = fs.list_files(spark, location) + fs.list_dirs(spark, location)
    return fs.is_file(spark, location) or any(not n.startswith(("_", ".")) for n in names)


VERSION_FILE_BYTES = 64 << 20   # of a sorted version's files, about; one task sorts the rows of one in memory
MOST_INCREMENTS = 1000          # before a compaction is due whatever their size
LEAST_TABLE_BYTES = 256 << 20   # a smaller table counts as this large


def _read_paths(spark: SparkSession, location: str) -> list[str]:
    """Folders that a read of the table scans now."""
    info = current_commit(spark, location)
    if info is None:
        return []
    return [_version_path(location, info),
            *(os.path.join(location, m["state"]) for _, _, m in pending_batches(spark, location, info))]


def commit_version(spark: SparkSession, location: str, stored_rows: DataFrame,
                   absorbed: dict[str, list] | None = None, after: int | None = None,
                   sort_by: str | None = None, partitions: int | None = None) -> dict:
    """Write a full version and make it current.

    ``after`` is the number of the version that the rows were made from.  If
    another writer has replaced that version since, the commit fails, so no
    writer's change is lost.

    ``stored_rows`` are one row per key (flattened fold rows or plain table
    rows).  With ``sort_by`` the version is range-partitioned and sorted on
    that column, so Parquet min/max statistics let range filters skip files.
    """
    number = 1 + (version_number(spark, location) if after is None else after)
    vid = uuid.uuid4().hex
    path = os.path.join(location, "versions", vid)
    rows = stored_rows
    if "first_ord" not in rows.columns:
        rows = flatten(unflatten(rows))
    if sort_by is not None:
        size = sum(fs.size(spark, p) for p in _read_paths(spark, location))
        n = partitions or 1 + size // VERSION_FILE_BYTES
        # The key splits rows that share one value of sort_by.
        rows = rows.repartitionByRange(n, sort_by, KEY).sortWithinPartitions(sort_by, KEY)
    rows.write.mode("errorifexists").parquet(path)
    info = {"base": os.path.join("versions", vid), "absorbed": absorbed or {}}
    fs.create_text(spark, os.path.join(_log_dir(location), f"{number:012d}.json"), json.dumps(info))
    info["number"] = number
    return info


def adopt_version(spark: SparkSession, location: str, table_path: str) -> dict:
    """Make an existing Parquet table of stored rows the first version, by
    reference: nothing is copied, and the table is only ever read."""
    if current_commit(spark, location) is not None:
        raise FileExistsError(f"{location} already holds a stored table")
    info = {"base": table_path, "absorbed": {}}
    fs.create_text(spark, os.path.join(_log_dir(location), f"{1:012d}.json"), json.dumps(info))
    info["number"] = 1
    return info


def ensure_table(spark: SparkSession, location: str, initial: DataFrame | str | None = None) -> bool:
    """Create the table with the stored schema if absent; True when created.

    ``initial`` rows become its first version (none gives an empty table);
    a path to a Parquet table of stored rows is adopted without copying.
    An existing table is left untouched.
    """
    if table_exists(spark, location):
        return False
    if isinstance(initial, str):
        adopt_version(spark, location, initial)
        return True
    rows = initial if initial is not None else spark.createDataFrame([], TABLE_SCHEMA)
    commit_version(spark, location, rows)
    return True


def ensure_named_table(spark: SparkSession, name: str, location: str) -> bool:
    """Create the catalog table ``name`` over an empty stored table at
    ``location`` if the catalog has no such table; True when created."""
    if spark.catalog.tableExists(name):
        return False
    ensure_table(spark, location)
    spark.catalog.createTable(name, path=_version_path(location, current_commit(spark, location)),
                              source="parquet")
    return True


def _within(batch_id: int, ranges: list) -> bool:
    """Whether a batch id lies in one of the sorted ``[first, last]`` ranges."""
    at = bisect_right(ranges, [batch_id, float("inf")])
    return at > 0 and batch_id <= ranges[at - 1][1]


def _ranges(batch_ids: list[int]) -> list:
    """Sorted batch ids as ``[first, last]`` ranges without gaps."""
    out: list = []
    for b in batch_ids:
        if out and b == out[-1][1] + 1:
            out[-1][1] = b
        else:
            out.append([b, b])
    return out


def committed_batches(spark: SparkSession, location: str,
                      absorbed: dict[str, list] | None = None) -> dict[str, dict[int, dict]]:
    """{stream: {batch_id: marker}} of committed batch increments.

    Markers of ``absorbed`` batches are only listed, not read, so reads stay
    cheap as they accumulate.
    """
    out: dict[str, dict[int, dict]] = {}
    root = os.path.join(location, "_batches")
    for stream in fs.list_dirs(spark, root):
        ranges = (absorbed or {}).get(stream, [])
        marks = {}
        for name in fs.list_files(spark, os.path.join(root, stream)):
            if name.endswith(".json") and not _within(int(name.split(".")[0]), ranges):
                text = fs.read_text(spark, os.path.join(root, stream, name))
                marks[int(name.split(".")[0])] = json.loads(text)
        out[stream] = marks
    return out


def committed_batch_ids(spark: SparkSession, location: str) -> dict[str, list[int]]:
    """{stream: sorted batch ids} of committed increments, from names alone."""
    root = os.path.join(location, "_batches")
    return {stream: sorted(int(n.split(".")[0]) for n in fs.list_files(spark, os.path.join(root, stream))
                           if n.endswith(".json"))
            for stream in fs.list_dirs(spark, root)}


def pending_batches(spark: SparkSession, location: str, info: dict | None = None,
                    through: dict[str, int] | None = None) -> list[tuple[str, int, dict]]:
    """Committed increments not yet absorbed into the current version
    (only those up to ``through[stream]`` when given)."""
    info = info or current_commit(spark, location) or {"absorbed": {}}
    absorbed = info.get("absorbed", {})
    out = []
    for stream, marks in committed_batches(spark, location, absorbed).items():
        last = through.get(stream, -1) if through is not None else None
        out += [(stream, b, m) for b, m in sorted(marks.items()) if last is None or b <= last]
    return out


def read_fold_rows(spark: SparkSession, location: str,
                   through: dict[str, int] | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Fold rows of the current version, and those of its pending increments.

    ``through`` limits increments to batches up to the given id per stream,
    which reads the table as it stood after those batches (while they are
    not yet compacted into a version).  The second item is None when no
    increment is pending.
    """
    info = current_commit(spark, location)
    if info is None:
        if table_exists(spark, location):
            return unflatten(spark.read.parquet(location)), None
        raise FileNotFoundError(f"no stored flight table at {location}")
    version_path = _version_path(location, info)
    version = unflatten(spark.read.parquet(version_path))
    pending = pending_batches(spark, location, info, through)
    if not pending:
        return version, None
    paths = [os.path.join(location, m["state"]) for _, _, m in pending]
    return version, unflatten(spark.read.parquet(*paths))


def merged_fold_rows(version: DataFrame, increments: DataFrame | None) -> DataFrame:
    """One fold row per key of a version and its increments.

    Only the version rows whose keys the increments touch take part in the
    fold; the other rows pass through.  The keys' side of that split is
    broadcast when adaptive execution measures it as small, and the version
    itself is then never shuffled.
    """
    if increments is None:
        return version
    keys = increments.select(KEY).distinct()
    untouched = version.join(keys, KEY, "left_anti")
    touched = version.join(keys, KEY, "left_semi")
    return untouched.unionByName(merge_fold_rows(touched.unionByName(increments)))


def read_stored_rows(spark: SparkSession, location: str) -> DataFrame:
    """Current stored rows with their fold bounds (one row per key)."""
    return flatten(merged_fold_rows(*read_fold_rows(spark, location)))


def read_current(spark: SparkSession, location: str, through: dict[str, int] | None = None) -> DataFrame:
    """The current table: 17 columns, one row per flight.

    With no pending increments this is a plain scan of the current version,
    so filters and column pruning reach Parquet; otherwise only the keys the
    increments touch are folded again.
    """
    return fold_rows_to_table(merged_fold_rows(*read_fold_rows(spark, location, through)))


def read_keys(spark: SparkSession, location: str, keys: DataFrame, through: dict[str, int] | None = None) -> DataFrame:
    """Merged fold rows of the flights in ``keys`` only; the others are scanned, not moved."""
    version, increments = read_fold_rows(spark, location, through)
    rows = version if increments is None else version.unionByName(increments)
    return merge_fold_rows(rows.join(keys.select(KEY).distinct(), KEY, "left_semi"))


def batch_marker(spark: SparkSession, location: str, stream: str, batch_id: int) -> dict | None:
    text = fs.read_text(spark, os.path.join(_marker_dir(location, stream), f"{batch_id:012d}.json"))
    return json.loads(text) if text is not None else None


def apply_batch(spark: SparkSession, location: str, stream: str, batch_id: int,
                fold_rows: DataFrame, quarantine: DataFrame | None = None,
                counts=None, outputs: dict[str, DataFrame] | None = None) -> bool:
    """Apply one batch increment all or nothing; False when it was applied before.

    ``outputs`` are further tables made from the batch, by name, that appear
    together with it (see :func:`read_output`).

    The increment is merged per key before it is written, so it holds one
    row per key it touches.  It becomes visible when its marker is created.
    """
    marker = os.path.join(_marker_dir(location, stream), f"{batch_id:012d}.json")
    if fs.exists(spark, marker):
        return False
    attempt = uuid.uuid4().hex
    bdir = _batch_dir(location, stream, batch_id, attempt)
    written = Observation("written")
    flatten(merge_fold_rows(fold_rows)).observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(os.path.join(bdir, "state"))
    if quarantine is not None:
        quarantine.write.mode("errorifexists").parquet(os.path.join(bdir, "quarantine"))
    for name, rows in (outputs or {}).items():
        rows.write.mode("errorifexists").parquet(os.path.join(bdir, name))
    rel = os.path.relpath(bdir, location)
    if callable(counts):
        counts = counts()
    counts = {**(counts or {}), "rows_written": written.get.get("rows", 0)}
    mark = {"state": os.path.join(rel, "state"), "attempt": attempt, "counts": counts}
    mark.update({name: os.path.join(rel, name) for name in [*(["quarantine"] if quarantine is not None else []), *(outputs or {})]})
    fs.create_text(spark, marker, json.dumps(mark))
    return True


def read_output(spark: SparkSession, location: str, name: str) -> DataFrame | None:
    """A table that was written with the batches, each committed batch once; None if no batch has it."""
    paths = [os.path.join(location, m[name])
             for marks in committed_batches(spark, location).values()
             for m in marks.values() if name in m]
    return spark.read.parquet(*paths) if paths else None


def last_output(spark: SparkSession, location: str, name: str, stream: str, before: int) -> DataFrame | None:
    """A table written by the last batch of ``stream`` before batch ``before``; None without such a batch."""
    earlier = [b for b in committed_batch_ids(spark, location).get(stream, []) if b < before]
    mark = batch_marker(spark, location, stream, earlier[-1]) if earlier else {}
    return spark.read.parquet(os.path.join(location, mark[name])) if name in mark else None


def read_quarantine(spark: SparkSession, location: str) -> DataFrame | None:
    """Rule-breaking events of every committed batch, each batch once."""
    return read_output(spark, location, "quarantine")


def batch_counts(spark: SparkSession, location: str) -> list[dict]:
    """Row counts recorded per committed batch, in batch order."""
    out = []
    for stream, marks in committed_batches(spark, location).items():
        for b, m in sorted(marks.items()):
            out.append({"stream": stream, "batch_id": b, **m.get("counts", {})})
    return out


def absorbed_now(spark: SparkSession, location: str) -> dict[str, list]:
    """Exactly the committed batches, as id ranges per stream, to record as
    absorbed by a new version.  Taken before the table is read, so a version
    never claims an increment it did not read, and a batch that arrives later
    under a smaller id is still pending."""
    return {stream: _ranges(ids) for stream, ids in committed_batch_ids(spark, location).items()}


def rewrite(spark: SparkSession, location: str, transform, sort_by: str | None = None,
            partitions: int | None = None) -> dict:
    """Commit a new version made by ``transform`` from the current stored rows
    (17 columns plus fold bounds); absorbs the increments it read."""
    after, absorbed = version_number(spark, location), absorbed_now(spark, location)
    rows = transform(read_stored_rows(spark, location))
    return commit_version(spark, location, rows, absorbed=absorbed, after=after, sort_by=sort_by, partitions=partitions)


def column_statistics(rows: DataFrame) -> DataFrame:
    """Per column: rows, nulls, approximate distinct values, min and max as
    text.  One aggregate pass, merged once."""
    aggs = []
    for c in TABLE_NAMES:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                 F.approx_count_distinct(c).alias(f"{c}__distinct"),
                 F.min(c).cast("string").alias(f"{c}__min"), F.max(c).cast("string").alias(f"{c}__max")]
    wide = rows.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    per_col = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__nulls").alias("nulls"),
                        F.col(f"{c}__distinct").alias("distinct"), F.col(f"{c}__min").alias("min"),
                        F.col(f"{c}__max").alias("max")) for c in TABLE_NAMES]
    return wide.select("rows", F.inline(F.array(*per_col)))


def register_version(spark: SparkSession, location: str, table_name: str) -> None:
    """Point a catalog table at the current version and compute statistics
    for all its columns, so the cost-based optimizer sees fresh figures.

    Use it on a compacted table: increments are not part of a version.
    """
    path = _version_path(location, current_commit(spark, location))
    if spark.catalog.tableExists(table_name):
        spark.sql(f"ALTER TABLE {table_name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {table_name}")
    else:
        spark.sql(f"CREATE TABLE {table_name} USING parquet LOCATION '{path}'")
    spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS FOR ALL COLUMNS")


def due_for_compaction(spark: SparkSession, location: str) -> bool:
    """Whether the increments hold a tenth of the version's bytes, or are too many to list."""
    version, *increments = _read_paths(spark, location) or [location]
    if len(increments) >= MOST_INCREMENTS:
        return True
    return 10 * sum(fs.size(spark, p) for p in increments) > max(fs.size(spark, version), LEAST_TABLE_BYTES)


def compact(spark: SparkSession, location: str, partitions: int | None = None,
            table_name: str | None = None) -> dict:
    """Fold the current version with its pending increments into a new version.

    The new version is sorted by event time (range filters on it skip files)
    and its column statistics are written beside it; then it is made
    current.  The previous version stays readable until the switch and
    afterwards.  Query results do not change.  With ``table_name`` the named
    catalog table is switched to the new version and analyzed.
    """
    if current_commit(spark, location) is None:
        raise FileNotFoundError(f"no stored flight table at {location}")
    info = rewrite(spark, location, lambda rows: rows, sort_by="event_timestamp", partitions=partitions)
    version = spark.read.parquet(_version_path(location, info))
    column_statistics(version).write.mode("errorifexists").parquet(
        os.path.join(location, "stats", os.path.basename(info["base"])))
    if table_name is not None:
        register_version(spark, location, table_name)
    return info


def read_statistics(spark: SparkSession, location: str) -> DataFrame:
    info = current_commit(spark, location)
    return spark.read.parquet(os.path.join(location, "stats", os.path.basename(info["base"])))
