"""Group near-duplicate documents with SuperMinHash signatures.

1. Documents with the same set of word shingles collapse to one representative.
2. Each representative gets a SuperMinHash signature: every shingle ranks all
   components by a permutation of its own, and a component keeps the shingle
   that ranks it first.  A component that is filled at one rank cannot change
   at a later one, so a long text stops after a few ranks.
3. Signatures are cut into bands; representatives that share a band are
   candidates.  At a similarity of 0.8 a pair escapes all bands with a
   probability below 1e-5.
4. Candidates are confirmed on their full shingle sets.  Each band bucket first
   tries its members against its smallest document, which connects a group of
   any size with one pair per member.  Buckets that still hold several groups
   then compare the members outside the main one with the others, block by
   block, so that a task holds a bounded part and only links leave it.
5. Union-find over the confirmed links, as min-label contraction with every
   round written to the shared folder, gives each document its group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofold.llm.tables import read, stored

SIMILAR_PERCENT = 80
RANKS = 241              # a prime, so that every multiplier gives a permutation
BANDS, BAND_ROWS = 40, 6  # of the first 240 components
BLOCK_SHINGLES = 500_000  # about how many a task holds of each side
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles, A-Z in lower case.

    With fewer words than ``width`` the whole sequence is one shingle; without
    words there is none.
    """
    from xxhash import xxh3_64_intdigest

    words = _WORD.findall((text or "").encode().lower())
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = _mixed(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(words) - width + 1 + k])
    return np.unique(out)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures, one row per non-empty set.

    A shingle's permutation is affine modulo the prime RANKS.  At rank j each
    shingle of an unfinished set offers itself for one component.
    """
    count = np.array([len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), count)
    step = (_mixed(items ^ np.uint64(0xA5A5)) % np.uint64(RANKS - 1)).astype(np.int64) + 1
    place = (_mixed(items ^ np.uint64(0x5A5A)) % np.uint64(RANKS)).astype(np.int64)
    empty = np.uint64(2**64 - 1)
    found = np.full(len(sets) * RANKS, empty)
    missing = np.full(len(sets), RANKS)
    for rank in range(RANKS):
        slot = owner * RANKS + place
        free = np.flatnonzero(found[slot] == empty)
        # The least random number wins among the shingles that reach a component at the same rank.
        draw, slot = _mixed(items[free] + np.uint64(rank)) >> np.uint64(1), slot[free]
        np.minimum.at(found, slot, draw)
        filled = np.unique(slot)
        missing -= np.bincount(filled // RANKS, minlength=len(sets))
        place = (place + step) % RANKS
        if rank % 4 == 3 or rank < 4:
            live = missing[owner] > 0
            if not live.any():
                break
            items, owner, step, place = items[live], owner[live], step[live], place[live]
    return found.reshape(len(sets), RANKS)


def _sketch(width: int):
    """Per document: set size, digest of the set, and the hashes of its bands (none for an empty set)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for whole in batches:
            for low in range(0, whole.num_rows, 500):
                batch = whole.slice(low, 500)
                sets = [shingles(t.as_py(), width) for t in batch[1]]
                filled = [s for s in sets if len(s)]
                rows = signatures(filled)[:, :BANDS * BAND_ROWS].reshape(len(filled), BANDS, BAND_ROWS)
                band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(filled), BANDS)).copy()
                for k in range(BAND_ROWS):
                    band = _mixed(band * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
                bands = iter(band.view(np.int64).tolist())
                yield pa.RecordBatch.from_arrays(
                    [batch[0], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                     pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "digest", "bands"])

    return scan


def _sets(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``doc_id, items``: the full shingle sets of the wanted documents."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                found = pa.array([shingles(t.as_py(), width).tobytes() for t in part[1]], pa.binary())
                yield pa.RecordBatch.from_arrays([part[0], found], ["doc_id", "items"])

    # Written first, so that Spark knows the size of the ids and need not move the texts for a short list.
    wanted = stored(wanted, "wanted")
    return stored(texts.join(wanted, "doc_id", "left_semi").mapInArrow(scan, "doc_id long, items binary"), "sets")


def _confirmed(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch[2], batch[3]):
                x, y = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= SIMILAR_PERCENT * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one, other = (known.select(F.col("doc_id").alias(k), F.col("items").alias(f"{k}_items")) for k in "ab")
    joined = pairs.join(one, "a").join(other, "b").select("a", "b", "a_items", "b_items")
    return stored(joined.mapInArrow(compare, "a long, b long"), "links")


def block_links(block: pa.Table) -> pa.Table:
    """Links ``a, b`` from the asking members of a block to its other rows, across groups.

    Rows are ``rep, component, asks, items``.  Each asking member marks its
    shingles in one table over the block, where the others count their hits.
    """
    block = block.sort_by("asks").combine_chunks()
    rep, group = block["rep"].to_numpy(), block["component"].to_numpy()
    sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in block["items"]]
    size = np.array([len(s) for s in sets], np.int64)
    start = np.cumsum(size) - size
    values, item = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(values), np.uint8)
    asked = len(sets) - sum(block["asks"].to_pylist())
    a, b = [], []
    for x in range(asked, len(sets)) if asked else ():
        own = item[start[x]:start[x] + size[x]]
        marked[own] = 1
        both = np.add.reduceat(marked[item[:size[:asked].sum()]], start[:asked], dtype=np.int64)
        marked[own] = 0
        alike = 100 * both >= SIMILAR_PERCENT * (size[:asked] + size[x] - both)
        found = rep[:asked][alike & (group[:asked] != group[x])]
        a.append(np.full(len(found), rep[x]))
        b.append(found)
    return pa.table({"a": pa.array(np.concatenate(a) if a else [], pa.int64()), "b": pa.array(np.concatenate(b) if b else [], pa.int64())})


def _stray_links(placed: DataFrame, known: DataFrame) -> DataFrame:
    """Links across groups in the buckets ``band, rep, n_shingles, component``.

    Buckets with the same members are compared once.  Each side of a bucket is
    dealt into blocks, and every pair of blocks is one small group.
    """
    # Sums, because an exclusive-or would cancel repeated rows; halves, because whole hashes would overflow.
    code = F.xxhash64("rep")
    same = F.struct(F.sum(F.shiftright(code, 32)).alias("high"), F.sum(code.bitwiseAND(0xFFFFFFFF)).alias("low"))
    buckets = placed.groupBy("band").agg(
        F.min("component").alias("main"), F.max("component").alias("other"), F.sum("n_shingles").alias("total"),
        F.count("*").alias("members"), same.alias("same")).where("main <> other")
    buckets = buckets.groupBy("members", "same", "total", "main").agg(F.min("band").alias("band"))
    mixed = stored(placed.join(buckets.select("band", "main", "total"), "band"), "mixed")
    strays = mixed.where("component <> main")
    asking = strays.groupBy("band").agg(F.sum("n_shingles").alias("asking_total"))

    def blocks(total: str):
        return F.floor(F.col(total) / BLOCK_SHINGLES) + 1

    def dealt(total: str):
        return F.pmod(F.xxhash64("rep", F.lit(total)), blocks(total))

    def all_of(total: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), blocks(total) - 1))

    asks = strays.join(asking, "band").select("band", "rep", "component", F.lit(True).alias("asks"), dealt("asking_total").alias("x"), all_of("total").alias("y"))
    answers = mixed.join(asking, "band").select("band", "rep", "component", F.lit(False).alias("asks"), all_of("asking_total").alias("x"), dealt("total").alias("y"))
    rows = asks.union(answers).join(known, F.col("rep") == known.doc_id).select("band", "x", "y", "rep", "component", "asks", "items")
    return stored(rows.groupBy("band", "x", "y").applyInArrow(
        lambda block: block_links(block.select(["rep", "component", "asks", "items"])), "a long, b long").distinct(), "links")


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable over ``a, b`` links, for every linked node.

    Each round every node hands its neighbours to the smallest of them, first
    over larger, then over smaller neighbours; chains shrink by a constant
    factor at least, and a node's links stay spread over tasks by partial minima.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    now = None  # count and hash of the edge set
    while True:
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        after = stored(small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
                       .where("u <> v").distinct(), "edges")
        before, now = now, after.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return after.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                after.select(F.col("v"), F.col("v")).distinct())
        edges = after


def near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``, one row per row of ``doc_id, text``.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of 0.8 or more; a group is everything reachable, named by
    its smallest id, and only that document is kept.  Null, empty and wordless
    texts are linked with nothing.  Repeated ids share the fate of their group.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketched = stored(texts.mapInArrow(_sketch(width), "doc_id long, n_shingles long, digest binary, bands array<long>"), "sketches")
    same = stored(sketched.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("rep")), "same")
    chosen = sketched.join(same, (sketched.digest == same.digest) & (sketched.doc_id == same.rep)).select("rep", "n_shingles", "bands")
    # Buckets of one document have no candidates.
    member = chosen.select("rep", "n_shingles", F.explode("bands").alias("band"))
    first = member.groupBy("band").agg(F.min(F.struct("rep", "n_shingles")).alias("first"), F.max("rep").alias("last")).where("first.rep <> last")
    first = stored(first.select("band", F.col("first.rep").alias("first"), F.col("first.n_shingles").alias("first_size")), "firsts")
    member = stored(member.join(first, "band").where("rep <> first"), "buckets")
    known = _sets(texts, member.select(F.explode(F.array("first", "rep")).alias("doc_id")).distinct(), width)

    # Sets of too different sizes cannot be similar, whatever they hold.
    sized = 100 * F.least("n_shingles", "first_size") >= SIMILAR_PERCENT * F.greatest("n_shingles", "first_size")
    links = _confirmed(stored(member.where(sized).select(F.col("first").alias("a"), F.col("rep").alias("b")).distinct(), "pairs"), known)
    grouped = components(links)

    # Members that their bucket's first document did not connect meet the other groups there.
    # The first document itself has met them all.
    placed = stored(member.join(grouped.withColumnRenamed("node", "rep"), "rep", "left").select(
        "band", "rep", "n_shingles", F.coalesce("component", "rep").alias("component")), "placed")
    more = _stray_links(placed, known)
    if not more.isEmpty():
        grouped = components(grouped.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    group = same.join(grouped, same.rep == grouped.node, "left").select("digest", F.coalesce("component", "rep").alias("component"))
    found = sketched.select("doc_id", "n_shingles", "digest").join(group, "digest", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, by two-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), width=2)
