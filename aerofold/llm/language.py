"""Identify languages by compression.

Each language has a dictionary of sample text.  A text is compressed once with
each dictionary (raw content, no training of its own) and gets the language
whose dictionary makes it smallest.  A narrow lead over the second language
marks the answer as unreliable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofold.llm.tables import fold_of, read

SAMPLE_BYTES = 300 << 10  # of dictionary per language
LEAST_SHARE = 1 << 10     # bytes that a longer text gives at least
PIECES = 4                # that a part of a text is made of
CHANCES = 1 << 40         # values of the hash that chooses texts
FOREIGN = 16              # pieces of another language that a dictionary is tried on
BLOCK_BYTES = 16 << 10    # compressed at a time, so that a long text does not outgrow the dictionary
NARROW = 0.01             # least lead of a reliable answer, as a share of the second size
UNKNOWN = "und"
LEAST_PART = 100          # a sample this many times smaller than the largest is too small to compare
_OTHER = regex.compile(r"[^\p{L}\p{M}]+")
_LETTER = regex.compile(r"\p{L}")


def _letters(text: str) -> bytes:
    """The text's words in lower case, with a space between them; combining marks belong to their letters."""
    return _OTHER.sub(" ", text.lower()).strip().encode() if _LETTER.search(text) else b""


def _share(sizes: list[tuple[int, int, int]]) -> int:
    """Bytes that each text may give so that all together fill SAMPLE_BYTES.

    ``sizes`` tells of every class of texts the bits of their size, their number and their bytes.
    """
    small, large = 0, sum(n for _, n, _ in sizes)
    if sum(size for _, _, size in sizes) <= SAMPLE_BYTES:
        return SAMPLE_BYTES
    share = 0
    for _, n, size in sorted(sizes):
        # Smaller texts give all they have, the rest an equal part of what that leaves.
        share = max(share, (SAMPLE_BYTES - small) // large)
        small, large = small + size, large - n
    return share


def learn(docs: DataFrame) -> dict[str, bytes]:
    """Sample text by language, about SAMPLE_BYTES each or all that there is.

    A language with many texts is learned from a share of them, one with few
    from longer parts of each; a part is made of pieces spread over the text.
    Rows without a text, a language or any letter teach nothing.  The sample is
    fixed by the documents themselves, so equal tables teach alike.  Lines that
    another language's sample explains better, such as quotes, are left out,
    and so are languages with less than a hundredth of the text of the largest.
    """
    size = F.octet_length("text")
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(CHANCES))
    sizes: dict[str, list] = {}
    for row in usable.groupBy("lang", F.length(F.bin(size)).alias("bits")).agg(
            F.count("*").alias("n"), F.sum(size).alias("size"), F.min(chance).alias("first")).collect():
        sizes.setdefault(row["lang"], []).append(row)
    if not sizes:
        return {}
    plan = []
    for name, rows in sizes.items():
        short = sum(min(r["size"], r["n"] * LEAST_SHARE) for r in rows)
        share = max(LEAST_SHARE, _share([(r["bits"], r["n"], r["size"]) for r in rows]))
        # At least one text is taken, also where all are copies.
        plan.append((name, share, max(CHANCES * SAMPLE_BYTES // short, min(r["first"] for r in rows) + 1)))
    plan = F.broadcast(docs.sparkSession.createDataFrame(plan, "lang string, share long, below long"))
    wide = F.floor(F.length("text") * F.col("share") / size / PIECES).cast("int")  # of a piece, in characters
    piece = lambda i: F.substring("text", (i * (F.length("text") - wide) / (PIECES - 1)).cast("int") + 1, wide)
    part = F.when(size <= F.col("share"), F.col("text")).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), piece), "\n"))
    rows = usable.join(plan, "lang").where(chance < F.col("below")).select("lang", "doc_id", part.alias("text")).distinct().collect()
    lines: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["doc_id"] is None, r["doc_id"], r["text"])):
        lines.setdefault(row["lang"], []).extend(filter(None, map(_letters, row["text"].splitlines())))
    lines = {name: own for name, own in lines.items() if own}
    sizes_of = {name: sum(map(len, own)) for name, own in lines.items()}
    lines = {name: own for name, own in lines.items() if LEAST_PART * sizes_of[name] >= max(sizes_of.values())}
    for _ in range(3):
        lines = _own_lines(lines)
    return {name: b" ".join(own) for name, own in lines.items()}


def _own_lines(lines: dict[str, list[bytes]]) -> dict[str, list[bytes]]:
    """The lines that their own language compresses best, each half judged by the other half."""
    names = list(lines)
    halves = []
    for half in (0, 1):
        sizes = _sizer([b" ".join(lines[n][1 - half::2]) for n in names])
        halves.append({n: [x for x in lines[n][half::2] if (found := sizes(x))[i] <= min(found)] for i, n in enumerate(names)})
    # A language that would lose everything keeps its sample.
    return {n: halves[0][n] + halves[1][n] or own for n, own in lines.items()}


def _sizer(samples: list[bytes]) -> Callable[[bytes], list[float]]:
    """A function that gives a text's compressed size with each sample as dictionary.

    A long dictionary also helps texts of other languages.  So each size is
    divided by what its dictionary leaves of other languages' text of about that
    length, and samples of any lengths can be compared.
    """
    import zstandard as zstd

    packers = [_packer(zstd, s) for s in samples]
    plain = _packer(zstd, b"")
    left = [[1.0] * len(samples)]  # by the bits of a text's length
    for bits in range(1, BLOCK_BYTES.bit_length() + 1):
        size = 3 << bits >> 2
        long = [i for i, s in enumerate(samples) if len(s) >= size]
        pieces = {i: [samples[i][k * (len(samples[i]) - size) // FOREIGN:][:size] for k in range(FOREIGN)] for i in long}
        bare = {i: [len(plain.compress(x)) for x in pieces[i]] for i in long}
        now = []
        for own, packer in enumerate(packers):
            others = [i for i in long if i != own]
            # Many languages share the pieces.
            shares = [len(packer.compress(pieces[i][k])) / bare[i][k] for i in others for k in range(0, FOREIGN, max(1, len(others) // 4))]
            now.append(sum(shares) / len(shares) if shares else left[-1][own])
        left.append(now)

    def sizes(text: bytes) -> list[float]:
        total = [0.0] * len(packers)
        for low in range(0, len(text), BLOCK_BYTES):
            block = text[low:low + BLOCK_BYTES]
            for i, (packer, rest) in enumerate(zip(packers, left[len(block).bit_length()])):
                total[i] += len(packer.compress(block)) / rest
        return total

    return sizes


def identify(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``doc_id, lang_pred, score, reliable`` of every row of ``doc_id, text``.

    ``score`` is the lead of the smallest size over the second, from 0 to 1,
    ties going to the first language by name.  A null text or one without a
    letter is ``und`` with score 0, and so is every text if nothing was learned.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = sorted(dictionaries)
        sizer = _sizer([dictionaries[n] for n in names])

        def judge(text: str | None) -> tuple[str, float]:
            data = _letters(text or "")
            if not names or not data:
                return UNKNOWN, 0.0
            sizes = sorted(zip(sizer(data), names))
            return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0

        for batch in batches:
            found = [judge(text.as_py()) for text in batch[1]]
            score = [s for _, s in found]
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array([n for n, _ in found], pa.string()), pa.array(score, pa.float64()),
                 pa.array([s >= NARROW for s in score], pa.bool_())], ["doc_id", "lang_pred", "score", "reliable"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, lang_pred string, score double, reliable boolean")


def _packer(zstd, sample: bytes):
    dictionary = zstd.ZstdCompressionDict(sample, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=3)
    return zstd.ZstdCompressor(level=3, write_content_size=False, dict_data=dictionary)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds; the fourth is held out."""
    docs = read(spark, data_dir, "documents")
    held_out = fold_of("doc_id", 4) == 2
    found = identify(docs, learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "reliable")
