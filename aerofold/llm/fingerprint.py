"""Fingerprint documents with invertible Bloom lookup sketches, with built-in expressions only.

A text is the set of its passages: its lines, long ones cut every PASSAGE_CHARS
characters, and for short texts its words too.  A sketch spreads the passages'
64-bit digests over three cells each; a cell holds how many it got and the
exclusive-or of their digests and checksums.  Only filled cells are kept, so a
sketch grows with its text.  Two sketches subtract cell by cell, shared passages
cancel out, and peeling recovers the digests that differ: a cell with a single
digest gives it up, which frees it from its other two cells, and so on.  When
cells stay stuck, both texts are sketched again, larger and with other hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerofold.llm.tables import read, stored

PASSAGE_CHARS = 200
SHORT_CHARS = 2 * PASSAGE_CHARS  # from here on, half a text holds a whole passage
ROUNDS = 12                      # of peeling
LARGER = 4                       # times as many cells when peeling fails
MOST_NEIGHBOURS = 20_000         # documents sorted together to find each one's next


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def passages(text: Column) -> Column:
    """Distinct digests of the text's passages; none for an empty text.

    Texts below SHORT_CHARS characters also count their words, in pieces of up to
    eight characters, and texts below half of that only those.  So a short text
    has something in common with a version of it that keeps one half.
    """
    lines = F.regexp_extract_all(text, F.lit(rf"[^\n]{{1,{PASSAGE_CHARS}}}"), F.lit(0))
    words = F.regexp_extract_all(text, F.lit(r"\S{1,8}|^\s+$"), F.lit(0))
    size = F.length(text)
    found = F.when(size >= SHORT_CHARS, lines).when(size >= SHORT_CHARS // 2, F.concat(lines, words)).otherwise(words)
    return F.array_distinct(F.transform(found, lambda p: F.xxhash64(p)))


def _check(digest: Column, seed: int) -> Column:
    return F.hash(digest, F.lit(seed))


def _entries(digests: Column, sign: int, width: Column, seed: int) -> Column:
    """What each digest adds to its three cells, one in each third of ``3 * width`` cells."""
    def cells(digest: Column) -> Column:
        return _let(F.xxhash64(digest, F.lit(seed)), lambda h: F.array(*(F.struct(
            (third * width + F.pmod(F.shiftright(h, 20 * third), width)).alias("cell"),
            F.lit(sign).alias("n"), digest.alias("key"), _check(digest, seed).alias("check")) for third in range(3))))

    return F.flatten(F.transform(digests, cells))


def _summed(entries: Column) -> Column:
    """The filled cells that ``cell, n, key, check`` entries add up to, in order; entries are sorted once."""
    def cell(rows: Column, start: Column, end: Column) -> Column:
        first = F.get(rows, start)
        return F.aggregate(F.sequence(start, end - 1), F.struct(
            first["cell"].alias("cell"), F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).alias("check")),
            lambda c, i: _plus(c, F.get(rows, i)))

    def cells(rows: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(rows) - 1), lambda i: (i == 0) | (F.get(rows, i)["cell"] != F.get(rows, i - 1)["cell"]))
        return _let(starts, lambda at: F.transform(at, lambda start, k: cell(rows, start, F.coalesce(F.get(at, k + 1), F.size(rows)))))

    filled = lambda c: (c["n"] != 0) | (c["key"] != 0) | (c["check"] != 0)
    return _let(F.sort_array(entries), lambda rows: F.when(F.size(rows) > 0, F.filter(cells(rows), filled)).otherwise(rows))


def _plus(cell: Column, other: Column) -> Column:
    return F.struct(cell["cell"].alias("cell"), (cell["n"] + other["n"]).alias("n"), cell["key"].bitwiseXOR(other["key"]).alias("key"),
                    cell["check"].bitwiseXOR(other["check"]).alias("check"))


def sketch(digests: Column, width: Column, seed: int = 0) -> Column:
    """The filled cells of a digest set among ``3 * width``."""
    return _summed(_entries(digests, 1, width, seed))


def sketched(digests: Column) -> Column:
    """``width, cells, digests``: a set with its sketch, large enough to be told from any set of its size."""
    width = F.pow(F.lit(2), F.ceil(F.log2(F.size(digests) + F.lit(1))) + 1).cast("long")
    return _let(F.struct(digests.alias("digests"), width.alias("width")), lambda s: F.struct(
        s["width"].alias("width"), sketch(s["digests"], s["width"]).alias("cells"), s["digests"].alias("digests")))


def _difference(one: Column, other: Column, width: Column, seed: int) -> Column:
    """How many digests only one of two sketches holds, recovered by peeling; null if some cells stay stuck."""
    negated = F.transform(other, lambda c: F.struct(c["cell"].alias("cell"), (-c["n"]).alias("n"), c["key"].alias("key"), c["check"].alias("check")))

    def single(cells: Column, sign: int) -> Column:
        alone = F.filter(cells, lambda c: (c["n"] == sign) & (c["check"] == _check(c["key"], seed)))
        return F.array_distinct(F.transform(alone, lambda c: c["key"]))

    def step(state: Column, _: Column) -> Column:
        found = F.struct(single(state["cells"], 1).alias("one"), single(state["cells"], -1).alias("other"))
        return F.when(F.size(state["cells"]) == 0, state).otherwise(_let(found, lambda f: F.struct(
            _summed(F.concat(state["cells"], _entries(f["one"], -1, width, seed), _entries(f["other"], 1, width, seed))).alias("cells"),
            (state["found"] + F.size(f["one"]) + F.size(f["other"])).alias("found"))))

    start = F.struct(_summed(F.concat(one, negated)).alias("cells"), F.lit(0).alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.when(F.size(s["cells"]) == 0, s["found"]))


def likeness(one: Column, other: Column) -> Column:
    """Jaccard similarity of two sketched sets, from 0 to 1; two empty sets are alike.

    The sketches are subtracted as they are.  If their widths differ, the smaller
    set is first sketched at the larger width.  The sets themselves are compared
    only if a larger pair of sketches does not peel either.
    """
    def compare(s: Column) -> Column:
        a, b, width = s["a"], s["b"], s["width"]
        at_width = lambda x: F.when(x["width"] == width, x["cells"]).otherwise(sketch(x["digests"], width))
        both = F.size(a["digests"]) + F.size(b["digests"])
        again = LARGER * width
        different = F.coalesce(
            _difference(at_width(a), at_width(b), width, 0),
            _difference(sketch(a["digests"], again, 1), sketch(b["digests"], again, 1), again, 1),
            F.size(F.array_except(a["digests"], b["digests"])) + F.size(F.array_except(b["digests"], a["digests"])))
        return F.when(both == 0, 1.0).otherwise(_let(different, lambda d: (both - d) / (both + d)))

    return _let(F.struct(one.alias("a"), other.alias("b"), F.greatest(one["width"], other["width"]).alias("width")), compare)


def fingerprint(text: Column, own: Column) -> Column:
    """The text's hash, its sketch's width and its filled cells (place, count, digests, checksums), in hexadecimal."""
    cell = lambda c: F.concat_ws(".", *(F.hex(c[part]) for part in ("cell", "n", "key", "check")))
    return F.lower(F.concat_ws(":", F.hex(F.xxhash64(text)), F.hex(own["width"]), F.array_join(F.transform(own["cells"], cell), ",")))


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text``: each document with the text of the next smaller id, the smallest with the greatest's.

    Ids are cut into ranges, and a range also gets the first document of the
    range after it, so texts are moved once and no task sees them all.  Rows
    without an id come last.  Null texts count as empty.
    """
    low, high, count = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    low, high = (low or 0) - 1, high or 0
    together = min(max(count // 256, 1), MOST_NEIGHBOURS)
    width = max(1, (high - low + 1) * together // max(count, 1))
    key = F.coalesce("doc_id", F.lit(low).cast("long"))
    span = F.floor((key - low) / width)
    tops = docs.select(span.alias("span"), key.alias("key")).groupBy("span").agg(F.max("key").alias("top"))
    before = F.lag("top").over(Window.orderBy("span"))
    guests = stored(tops.select(F.coalesce(before, F.lit(high).cast("long")).alias("guest"), F.col("span").alias("host")), "ranges")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"), span.alias("span"))
    rows = rows.join(guests, rows.key == guests.guest, "left").select(
        "doc_id", "text", "key", F.explode(F.array_compact(F.array(
            F.struct("span", F.lit(False).alias("visits")), F.when(F.col("host").isNotNull(), F.struct(F.col("host").alias("span"), F.lit(True).alias("visits")))))).alias("at"))
    order = Window.partitionBy("at.span").orderBy("at.visits", F.desc("key"), "text")
    return rows.withColumn("next_text", F.lead("text").over(order)).where(~F.col("at.visits")).select("doc_id", "text", "next_text")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version whose second half comes from the next document."""
    rows = with_next(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    rows = rows.withColumn("edited", edited)
    sets = rows.select("doc_id", "text", "edited", sketched(passages(F.col("text"))).alias("own"), sketched(passages(F.col("edited"))).alias("changed"),
                       sketched(passages(F.coalesce("next_text", F.lit("")))).alias("following"))
    return sets.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text"), F.col("own")).alias("fingerprint"),
        fingerprint(F.col("edited"), F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("following")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table, and how alike each text is to its edit and to the next."""
    return compare_edits(read(spark, data_dir, "documents"))
