"""Write token ids as flat binary shards in document order, and read them memory-mapped.

A folder holds, for each shard, ``<name>.ids`` (all ids in a row, unsigned
16-bit where the vocabulary allows it, otherwise 32-bit, little-endian) and
``<name>.idx`` (signed 64-bit little-endian: the end offset of each document,
then the document ids).  Shards follow each other in ascending document id,
documents without an id first.  A shard's base, the number of ids before it,
is the prefix sum over the shards' sizes.

Shards are memory-mapped, so the folder must be on storage that executors
mount, such as the shared checkpoint folder.  A task that runs again writes
under a new name; only files that finished tasks report belong to the set.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofold.llm.tables import local_path, read, tokenizer_file
from aerofold.llm.tokens import encoder
from aerofold.session import new_work_dir

END_ID = 2
SHARDS = "shard long, name string, ids long, documents long, without_id long, width long, base long"


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, vocabulary: int, end_id: int = END_ID) -> DataFrame:
    """Encode ``doc_id, text`` into shards in ``folder``; return one row per shard, with its base.

    A null or empty text is the end id alone.  The number of shards follows
    the input's partitions.  Only one small row per shard reaches the driver.
    """
    spark = docs.sparkSession
    width = 2 if vocabulary <= 1 << 16 else 4
    end = np.array([end_id], "<u4").tobytes()
    shards = max(1, docs.rdd.getNumPartitions())
    cuts = docs.select(F.col("doc_id").cast("double")).approxQuantile(
        "doc_id", [k / shards for k in range(1, shards)], 0.1 / shards) if shards > 1 else []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            at = np.searchsorted(cuts, [-np.inf if d is None else float(d) for d in batch[0].to_pylist()], "right")
            ids = [np.frombuffer(words.encode(t.as_py()) + end, "<u4").astype(f"<u{width}").tobytes() for t in batch[1]]
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), batch[0], pa.array(ids, pa.binary())],
                                             ["shard", "doc_id", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, sizes, doc_ids, shard = uuid.uuid4().hex, [], [], None
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, name)
        with open(path + ".ids", "xb") as out:
            for batch in batches:
                for ids in batch[2]:
                    data = ids.as_buffer()
                    sizes.append(data.size // width)
                    out.write(data)
                doc_ids += batch[1].to_pylist()
                if batch.num_rows:
                    shard = batch[0][0].as_py()
        missing = doc_ids.count(None)
        with open(path + ".idx", "xb") as out:
            out.write(np.cumsum(sizes, dtype="<i8").tobytes())
            out.write(np.array([d or 0 for d in doc_ids], "<i8").tobytes())
        if sizes:
            yield pa.RecordBatch.from_pylist([{"shard": shard, "name": name, "ids": sum(sizes), "documents": len(sizes),
                                               "without_id": missing, "width": width}])

    encoded = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "shard long, doc_id long, ids binary")
    written = (encoded.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "doc_id", "ids")
               .mapInArrow(write, SHARDS.rsplit(",", 1)[0]).collect())
    written.sort(key=lambda r: r["shard"])
    bases = accumulate((r["ids"] for r in written), initial=0)
    return spark.createDataFrame([(*r, base) for r, base in zip(written, bases)], SHARDS)


def read_tokens(shards: DataFrame, folder: str) -> DataFrame:
    """One row per document from the shard files: its place among all ids, its length and its checksum."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in batch.to_pylist():
                path, n = os.path.join(folder, s["name"]), s["documents"]
                ids = np.memmap(path + ".ids", f"<u{s['width']}", "r")
                index = np.memmap(path + ".idx", "<i8", "r")
                for low in range(0, n, 10_000):
                    high = min(n, low + 10_000)
                    ends = np.asarray(index[low:high])
                    starts = np.concatenate([index[low - 1:low] if low else [0], ends[:-1]]).astype(np.int64)
                    crc = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                    absent = np.arange(low, high) < s["without_id"]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.asarray(index[n + low:n + high]), pa.int64(), mask=absent),
                         pa.array(starts + s["base"]), pa.array(ends - starts), pa.array(crc, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = shards.repartition(max(1, shards.count()), "name")
    return spread.mapInArrow(scan, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the whole ``documents`` table into binary shards and describe each document as read back."""
    folder = local_path(new_work_dir(spark, "tokens"))
    shards = write_tokens(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder, 50_257)
    return read_tokens(shards, folder)
