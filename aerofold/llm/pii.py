"""Find and mask personal data with built-in expressions only.

Regular expressions propose spans, validators confirm them (octet range for IP
addresses, the Luhn sum for cards, mod-97 for IBANs, digit counts for phones),
and words just before a span adjust its score.  Emails, IP addresses, cards and
international phone numbers stand on their own; a national phone number or an
IBAN needs the score that its validator or its context gives.

Positions are code points from 0, ends exclusive.  Spans of one kind never
overlap.  A null or empty text has none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofold.llm.tables import read

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
THRESHOLD = 0.5  # least score of a reported span
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.  Patterns repeat single character classes only,
    and start at the edge of a run (``\\G``: where the last match ended), so
    that they take linear time and constant stack on texts of any length."""

    name: str
    pattern: str
    hint: str      # a text without this character has no match
    score: float
    context: str

    def confirmed(self, value: Column) -> Column:
        digits = F.regexp_replace(value, "[^0-9]", "")
        if self.name == "ip":
            return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
        if self.name == "card":
            return F.when(F.length(digits).between(13, 19), F.call_function("luhn_check", digits)).otherwise(False)
        if self.name == "phone":
            return F.length(digits).between(9, 15)
        if self.name == "iban":
            return _mod97(F.regexp_replace(value, " ", "")) == 1
        return F.lit(True)


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?=\.[A-Za-z0-9-])"
                  r"[A-Za-z0-9.-]*?(?![A-Za-z0-9-]|\.[A-Za-z0-9-])", "@", 0.7, r"e-?mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+", ".", 0.6, r"\bip\b|host|server|address"),
    Kind("card", r"[0-9](?=[ -]?[0-9])[0-9 -]*?(?![0-9]|[ -][0-9])", "", 0.6, r"card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", 0.6, r"phone|tel|call|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])", "", 0.5, r"iban|account|bank"),
    Kind("national_phone", r"(?<![0-9+(][ .-]?)\(?(?<![0-9])[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])", "", 0.3,
         r"phone|tel|call|mobile|fax"),
)
BASE = ("email", "ip", "card", "phone")


def _mod97(account: Column) -> Column:
    moved = F.split(F.concat(F.substring(account, 5, 99), F.substring(account, 1, 4)), "")
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0),
                       lambda rest, c: (rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)


def _placed(kind: Kind, found: Column, gaps: Column) -> Column:
    """Spans from the matches and the texts between them, in order."""
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    last = lambda part: F.substring(part, -CONTEXT_CHARS, CONTEXT_CHARS)

    def place(state: Column, i: Column) -> Column:
        value, gap = found[i], gaps[i]
        start = state["at"] + F.length(gap)
        end = start + F.length(value)
        near = F.lower(last(F.concat(state["before"], last(gap)))).rlike(kind.context)
        score = F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
        kept = kind.confirmed(value) & (score >= THRESHOLD)
        before = last(F.concat(state["before"], last(gap), last(value)))
        return F.struct(end.alias("at"), before.alias("before"), F.when(kept, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    placed = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1),
                         F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), empty.alias("spans")), place, lambda s: s["spans"])
    return F.when(F.size(found) > 0, placed).otherwise(empty)


def find_spans(docs: DataFrame) -> DataFrame:
    """Add ``pii_spans``: array of ``kind, start, end, score``, by kind as in KINDS, then by start."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found, gaps = {k: f"pii_found_{k.name}" for k in KINDS}, {k: f"pii_gaps_{k.name}" for k in KINDS}
    none = F.array().cast("array<string>")
    out = docs.withColumns({found[k]: F.when(text.contains(k.hint), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)))
                            .otherwise(none) for k in KINDS})
    # Short digit runs are no cards; a text whose runs are all short needs no positions.
    out = out.withColumns({gaps[k]: F.when(F.exists(found[k], lambda v: F.length(v) >= (13 if k.name == "card" else 1)),
                                           F.split(text, k.pattern, -1)) for k in KINDS})
    spans = [F.when(F.col(gaps[k]).isNotNull(), _placed(k, F.col(found[k]), F.col(gaps[k]))) for k in KINDS]
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return (out.withColumn("pii_spans", F.concat(*(F.coalesce(s, empty) for s in spans)))
            .drop(*found.values(), *gaps.values()))


def mask(docs: DataFrame) -> DataFrame:
    """Replace every span of ``text`` by its kind in brackets; overlapping spans become one.

    Keeps the columns of ``docs``; a null text stays null, and ``n_chars``, if
    there, follows the new text.
    """
    text = F.col("text")
    by_start = F.array_sort(F.transform("pii_spans", lambda s: F.struct(s["start"], -s["end"], s["end"], s["kind"])))

    def step(state: Column, span: Column) -> Column:
        start, end = span["start"], span["end"]
        between = F.substring(text, state["at"] + 1, start - state["at"])
        return F.when(start >= state["at"], F.struct(
            end.alias("at"), F.concat(state["out"], between, F.lit("["), F.upper(span["kind"]), F.lit("]")).alias("out"))
        ).otherwise(F.struct(F.greatest(state["at"], end).alias("at"), state["out"].alias("out")))

    masked = F.aggregate(by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    out = find_spans(docs).withColumn("text", F.when(F.size("pii_spans") > 0, masked).otherwise(text)).drop("pii_spans")
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the four base kinds' spans."""
    found = find_spans(read(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "pii_spans")
    count = lambda kind: F.size(F.filter("pii_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("pii_spans", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *(count(k) for k in BASE), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("pii_spans")).alias("spans"), F.array_max(F.transform("pii_spans", lambda s: s["score"])).alias("top_score"))
