"""Pack tokenised documents into fixed-length training sequences by best-two-fit.

Documents become pieces of at most one sequence's length.  Pieces are dealt
evenly by hash into groups of bounded size, and each group is packed on its
own: a sequence is filled greedily with the longest pieces that fit, then its
shortest piece gives way to two unpacked pieces that fill the gap better.  A
group leaves at most a few sequences partly empty, so the number of sequences
stays close to the least possible at any size.
"""

from __future__ import annotations

from bisect import bisect_right, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofold.llm.tables import read, tokenizer_file
from aerofold.llm.tokens import KEPT_BYTES, encoder

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_DOCUMENTS = 25_000       # documents whose pieces are packed together
GROUP_CHARACTERS = 20_000_000  # of their texts, if the pieces carry their ids
BATCH_PIECES = 1_000           # handed to Spark at a time, at most 16 MB of ids
KEPT_BYTES_WITH_IDS = 30_000_000  # of known words, as the shuffled ids need memory too


def pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
           keep_ids: bool = True) -> DataFrame:
    """One row per piece of each document's ids, the end id included; ``ids`` is null unless kept.

    A null or empty text is the end id alone.  Only documents longer than
    ``capacity`` are cut; their last piece may be shorter.  ``ids_crc32`` is
    taken over the ids as little-endian unsigned 32-bit integers, as ``ids`` holds them.
    """
    end = np.array([end_id], "<u4").tobytes()
    room = KEPT_BYTES_WITH_IDS if keep_ids else KEPT_BYTES

    # Texts go to the workers a few at a time: Arrow batches would hold thousands of them, in both processes.
    @F.udf("array<binary>", useArrow=False)
    def cut(text: str | None) -> list[bytes]:
        ids = encoder(tokenizer, room).encode(text) + end
        return [ids[at:at + capacity * 4] for at in range(0, len(ids), capacity * 4)]

    parts = docs.select(F.col("doc_id").cast("long"), F.posexplode(cut(F.col("text").cast("string"))).alias("piece", "ids"))
    return parts.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                        (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                        F.when(F.lit(keep_ids), F.col("ids")).alias("ids"))


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` by sequence; every length is from 1 to ``capacity``.

    Equal lengths are taken in order, so the same input packs the same way.
    """
    stock: dict[int, list[int]] = {}
    for i in range(len(lengths) - 1, -1, -1):
        stock.setdefault(lengths[i], []).append(i)
    sizes = sorted(stock)  # the lengths still unpacked

    def take(size: int) -> int:
        left = stock[size]
        item = left.pop()
        if not left:
            del sizes[bisect_right(sizes, size) - 1]
        return item

    def give_back(size: int, item: int) -> None:
        if not stock[size]:
            insort(sizes, size)
        stock[size].append(item)

    def best_pair(gap: int) -> tuple[int, int, int]:
        """The two unpacked lengths of the greatest sum up to ``gap``, and that sum."""
        best, low, high = (0, 0, 0), 0, bisect_right(sizes, gap) - 1
        while low <= high and best[0] < gap:
            total = sizes[low] + sizes[high]
            if total > gap or (low == high and len(stock[sizes[low]]) < 2):
                high -= 1
                continue
            best = max(best, (total, sizes[high], sizes[low]))
            low += 1
        return best

    sequences = []
    while sizes:
        filled, gap = [], capacity
        while sizes and sizes[0] <= gap:
            size = sizes[bisect_right(sizes, gap) - 1]
            filled.append((size, take(size)))
            gap -= size
        if gap and len(filled) > 1:
            size, item = filled[-1]  # taken longest first, so the last is the shortest
            total, one, other = best_pair(gap + size)
            if total > size:
                filled[-1:] = [(one, take(one)), (other, take(other))]
                give_back(size, item)
        sequences.append([item for _, item in filled])
    return sequences


def pack(parts: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there, gapless from 0; other columns stay.

    ``groups`` bounds how many pieces one task packs at a time.  Sequence ids
    are unique, not consecutive.  Repeated rows are packed once each.
    """

    def packed(key: tuple, group: pa.Table) -> pa.Table:
        encoder.cache_clear()  # the ids are made, and the group needs the memory
        group = group.drop_columns("packing_group").combine_chunks()
        by_length = pc.sort_indices(group, [(c, "ascending") for c in ("length", "doc_id", "piece", "ids_crc32")]).to_numpy()
        lengths = group["length"].to_numpy()[by_length]
        sequences = best_two_fit(lengths.tolist(), capacity)
        order = np.fromiter((i for s in sequences for i in s), np.int64, len(lengths))
        counts = np.array([len(s) for s in sequences])
        starts = np.cumsum(lengths[order]) - lengths[order]
        firsts = np.repeat(np.cumsum(counts) - counts, counts)
        out = group.take(pa.array(by_length[order]))
        out = out.append_column("sequence_id", pa.array(np.repeat(np.arange(len(sequences)), counts) * groups + key[0].as_py()))
        out = out.append_column("offset", pa.array(starts - starts[firsts]))
        return pa.Table.from_batches(out.to_batches(BATCH_PIECES))

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    schema = T.StructType([*parts.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return parts.withColumn("packing_group", group).groupBy("packing_group").applyInArrow(packed, schema)


def packed_sequences(docs: DataFrame, tokenizer: str, keep_ids: bool = True) -> DataFrame:
    """Every document's pieces with their places in sequences of 4096 tokens, and their ids if wanted."""
    parts = pieces(docs, tokenizer, keep_ids=keep_ids)
    characters = F.coalesce(F.sum(F.length("text")), F.lit(0)) if keep_ids else F.lit(0)  # without ids, no need to read the texts
    size = docs.agg(F.count(F.lit(1)).alias("documents"), characters.alias("characters")).first()
    groups = max(size["documents"] // GROUP_DOCUMENTS, size["characters"] // GROUP_CHARACTERS) + 1
    return pack(parts if keep_ids else parts.drop("ids"), groups)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table into as few 4096-token sequences as the method can."""
    return packed_sequences(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), keep_ids=False)
