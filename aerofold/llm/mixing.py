"""Mix sources to target weights by entropy balancing, with built-in expressions only.

Every document gets a rate, how often the mix should take it.  Among all rates
between 0 and 2 whose words add up to each source's target, entropy balancing
chooses those closest to 1; they are logistic tilts ``2 / (1 + exp(-t * size))``
of the document's size, with one multiplier ``t`` per source from the convex
dual.  Newton's method solves each source's dual on a row of size classes, at
most a few per power of two, so a source of any size is one small row.

Rates are then rounded to whole copies so that each source's words stay near
its target: per source and size first, and within a size by the hash of the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerofold.llm.tables import WORD, read, stored

WEIGHTS = (3.0, 1.0, 2.0)  # of the sources in order, repeating
SHARE = 1.5                # words of the mix, as a share of all words
MOST = 2                   # copies of a document at most
NEWTON_STEPS = 60
RANKED_TOGETHER = 50_000   # equal-sized documents of a source ranked in one group


def targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` words to ``source, source_size``, one row per source.

    Sources, by code point and null last, share SHARE of all words by WEIGHTS.
    No target exceeds MOST times its source; the excess is shared again by
    weight.  That is a common level per weight: each target is the smaller of
    its limit and its weight times the level.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    out = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), F.pmod(nth, F.lit(len(WEIGHTS))) + 1))
    limit = MOST * F.col("source_size").cast("double")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    total = SHARE * F.sum("source_size").over(everything)
    level = ((total - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    out = out.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return out.withColumn("target", F.least(limit, F.col("weight") * F.col("level"))).drop("weight", "level")


def _rate(tilt: Column, mean: Column) -> Column:
    return MOST / (1 + F.exp(-tilt * mean))


def tilt(classes: Column, target: Column) -> Column:
    """The multiplier of a source's dual: Newton steps, kept inside a shrinking bracket.

    ``classes`` holds ``words`` and ``mean``, the mean size relative to the source's.
    """
    def step(state: Column, _: Column) -> Column:
        x = state["x"]
        sums = F.aggregate(classes, F.struct((-target).alias("g"), F.lit(0.0).alias("h")), lambda s, c: F.struct(
            (s["g"] + c["words"] * _rate(x, c["mean"])).alias("g"),
            (s["h"] + c["words"] * c["mean"] * _rate(x, c["mean"]) * (1 - _rate(x, c["mean"]) / MOST)).alias("h")))

        def move(s: Column) -> Column:
            low, high = F.when(s["g"] > 0, state["low"]).otherwise(x), F.when(s["g"] > 0, x).otherwise(state["high"])
            newton = x - F.try_divide(s["g"], s["h"])
            return F.struct(low.alias("low"), high.alias("high"),
                            F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("x"))

        return F.transform(F.array(sums), move)[0]

    start = F.struct(F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), F.lit(0.0).alias("x"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step, lambda s: s["x"])


def mix(docs: DataFrame) -> DataFrame:
    """How many copies of each document the mix takes: ``doc_id, size, source_size, target, copies, taken``.

    Size is the number of words; a null text has none and adds nothing.
    Repeated rows count one by one.  Equal input gives an equal mix.
    """
    sized = stored(docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
                               .cast("long").alias("size")), "sized")
    sizes = sized.groupBy("source", "size").agg(F.count("*").alias("n")).withColumn(
        "class", F.when(F.col("size") > 0, F.floor(4 * F.log2("size"))))
    classes = sizes.groupBy("source", "class").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("size")).alias("words"))
    sources = classes.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.sum("n").alias("documents"),
        F.sort_array(F.collect_list(F.struct("class", "n", "words"))).alias("classes"))
    relative = F.transform("classes", lambda c: F.struct(
        c["words"].cast("double").alias("words"),
        F.coalesce(F.try_divide(c["words"] * F.col("documents"), c["n"] * F.col("source_size")), F.lit(0.0)).alias("mean"),
        c["class"].alias("class")))
    solved = targets(sources).withColumn("classes", relative).withColumn("tilt", tilt(F.col("classes"), F.col("target")))
    full = F.col("target") >= MOST * F.col("source_size")
    rates = stored(solved.select("source", "source_size", "target", F.explode(F.transform("classes", lambda c: F.struct(
        c["class"].alias("class"), F.when(full, F.lit(float(MOST))).otherwise(_rate(F.col("tilt"), c["mean"])).alias("rate")
    ))).alias("c")).select("source", "source_size", "target", "c.*"), "rates")

    # Copies of all documents of one source and size together.
    s, r = sizes.alias("s"), rates.alias("r")
    cells = s.join(r, F.col("s.source").eqNullSafe(F.col("r.source")) & F.col("s.class").eqNullSafe(F.col("r.class"))).select(
        "s.source", "s.size", "s.n", "r.source_size", "r.target", "r.rate")
    longest = Window.partitionBy("source").orderBy(F.desc("size"))
    shortest = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("source")
    upto = F.sum(F.col("n") * F.col("rate")).over(longest.rowsBetween(Window.unboundedPreceding, 0))
    cells = cells.withColumn("upto", F.floor(upto + 0.5))
    copies = F.col("upto") - F.coalesce(F.lag("upto").over(longest), F.lit(0))
    cells = cells.withColumn("copies", F.least(F.greatest(copies, F.lit(0)), MOST * F.col("n")))
    # What is still missing or too much is made up with the shortest documents.
    cells = cells.withColumn("missing", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(whole))
    room = F.when(F.col("missing") > 0, MOST * F.col("n") - F.col("copies")).otherwise(F.col("copies"))
    cells = cells.withColumn("room", room)
    left = F.abs("missing") - F.coalesce(F.sum(F.col("room") * F.col("size")).over(shortest), F.lit(0))
    moved = F.least(F.greatest(F.coalesce(F.round(F.try_divide(left, F.col("size"))), F.lit(0.0)), F.lit(0.0)), F.col("room"))
    cells = stored(cells.select("source", "size", "n", "source_size", "target",
                                (F.col("copies") + F.signum("missing") * moved).cast("long").alias("copies")), "copies")

    d, c = sized.alias("d"), cells.alias("c")
    placed = d.join(c, F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.size") == F.col("c.size"))).select(
        "d.doc_id", "d.source", "d.size", "c.source_size", "c.target", "c.n", "c.copies").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / RANKED_TOGETHER)))
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("doc_id"), "doc_id"))
    share = lambda k: F.floor(k * F.col("copies") / F.col("n"))
    placed = placed.withColumn("rank", rank).withColumn("copies", share(F.col("rank")) - share(F.col("rank") - 1))
    return placed.select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the whole ``documents`` table to its sources' target weights."""
    return mix(read(spark, data_dir, "documents"))
