"""Clean documents line by line, then reject those that lose too much or repeat themselves.

Built-in expressions only, one pass over the rows and no shuffle.  A line goes
when it breaks a punctuation, navigation or boilerplate rule; a document goes
when more than half of its text sits in such lines, when it is too short, or
when too many of its words lie in passages that it has more than once.

A word is a run of characters other than ASCII white space.  A null text has no
words and is rejected, as an empty one is.  Repeated rows are judged alike, and
columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofold.llm.tables import read

MIN_WORDS = 20
WINDOW = 8                 # words of a passage, a power of two
MAX_REPEAT_PERCENT = 30    # of the words in passages found more than once
MAX_LOST_PERCENT = 50      # of the characters in removed lines
SYMBOLS = "#*$%&|<>"
# Marks that prose uses a few times per line, and markup or shouting all the time.
MARKS = SYMBOLS + "!?=~^_{}@•·»«"
END_MARK = r"[.!?:;…。！？।؟][\"'”’»)\]]*\s*$"
NAVIGATION = r"(?i)^\W*(?:home|menu|next|previous|back|search|log ?in|sign ?(?:in|up)|register|share|read more|skip to content)\b"
BOILERPLATE = ("all rights reserved", "cookie", "privacy policy", "terms of use", "terms of service", "enable javascript",
               "subscribe to", "lorem ipsum", "powered by", "©")
SHORT_LINE = 5             # words; a longer line may end without a mark
NOTICE_WORDS = 40          # a boilerplate phrase condemns lines up to this long


def _has_notice(text: Column) -> Column:
    lower = F.lower(text)
    return reduce(or_, (lower.contains(phrase) for phrase in BOILERPLATE))


def broken_rule(line: Column, marks: Column | bool = True, notices: Column | bool = True) -> Column:
    """The rule that a line breaks first: punctuation, navigation or boilerplate; null if none.

    ``marks`` and ``notices`` tell whether its text has marks or notices at all.
    """
    words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    return (F.when(F.lit(marks) & (F.regexp_count(line, F.lit(f"[{MARKS}]")) * 3 >= words + 3), "punctuation")
            .when((words < SHORT_LINE) & (line.rlike(NAVIGATION) | ~line.rlike(END_MARK)), "navigation")
            .when(F.lit(notices) & (words <= NOTICE_WORDS) & _has_notice(line), "boilerplate"))


def _word_chars(words: Column | str) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def _rest(values: str, skip: int) -> Column:
    return F.slice(values, skip + 1, F.size(values))


def count_repeats(docs: DataFrame, words: str, out: str) -> DataFrame:
    """Add ``out``: how many of the array ``words`` lie in windows of eight that occur twice or more.

    Hashes of windows of two, four and eight words build on one another.  Only
    texts with a repeated hash sort them, to find where the repeats stand.
    """
    kept = docs.columns
    rows = docs.withColumn("_h", F.transform(words, lambda w: F.xxhash64(w)))
    width = 1
    while width < WINDOW:
        rows = rows.withColumn("_h", F.zip_with("_h", _rest("_h", width), lambda a, b: F.xxhash64(a, b)))
        width *= 2
    rows = rows.withColumn("_h", F.slice("_h", 1, F.greatest(F.size("_h") - (WINDOW - 1), F.lit(0))))
    placed = F.sort_array(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("_h", F.when(F.size(F.array_distinct("_h")) < F.size("_h"), placed))
    same = F.zip_with("_h", _rest("_h", 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    rows = rows.withColumn("_h", F.sort_array(F.array_distinct(F.flatten(F.filter(same, lambda p: p.isNotNull())))))
    steps = F.zip_with("_h", _rest("_h", 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(steps, F.lit(0).cast("long"), lambda n, step: n + step)
    return rows.select(*kept, F.coalesce(total, F.lit(0)).cast("long").alias(out))


def apply_rules(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its statistics, the verdicts and ``clean_text``.

    ``clean_text`` holds the lines that break no rule, ``lines_removed`` counts
    the others, and ``lost_percent`` is their share of the characters in words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    rows = rows.select("doc_id", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"),
                       F.filter(F.split("text", "\n"), lambda l: l.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
                       F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
                       F.col("text").rlike(f"[{MARKS}]").alias("marks"), _has_notice(F.col("text")).alias("notices"))
    rows = count_repeats(rows, "words", "n_repeat_words")
    rows = rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), _word_chars("words").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words", "lines",
        F.filter("lines", lambda l: broken_rule(l, F.col("marks"), F.col("notices")).isNull()).alias("clean"))
    left = _word_chars(F.split(F.array_join("clean", "\n"), r"[\x20\x09-\x0D]+"))
    lost = F.when(F.size("clean") < F.size("lines"), F.col("word_chars") - left).otherwise(0)
    rows = rows.withColumn("lost", lost)
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    # A generator keeps later filters on the results from repeating the work above.
    return rows.select("doc_id", F.inline(F.array(F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        (~base_failed & (100 * F.col("lost") <= MAX_LOST_PERCENT * F.col("word_chars"))).alias("kept"),
        (F.size("lines") - F.size("clean")).cast("long").alias("lines_removed"),
        F.coalesce(F.try_divide(100.0 * F.col("lost"), "word_chars"), F.lit(0.0)).alias("lost_percent"),
        F.array_join("clean", "\n").alias("clean_text")))))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line statistics of every document, and whether the rules keep it."""
    return apply_rules(read(spark, data_dir, "documents")).drop("clean_text")
