"""Find what conversations share at their beginning, as the nodes of a trie.

1. Each conversation becomes one row of turn digests; conversations with equal
   turns collapse to one path with a count, however many there are.
2. The distinct paths are sorted and cut into shards of neighbouring prefixes.
   A popular beginning is cut like any other, so no shard grows with it.
3. Each shard numbers its turns densely and packs its trie into two arrays:
   the child of node ``s`` by turn ``t`` stands at ``BASE[s] + t`` if ``CHECK``
   there says ``s``.  Walking all paths gives every node its figures.
4. Only nodes on the border between two shards can belong to both.  Their
   partial figures are merged in shard order with one open branch in memory.

Texts never leave the first step.  A conversation must fit in a task as 20
bytes per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerofold.llm.tables import WORD, stored
from aerofold.llm.turns import with_place

SHARD_PATHS = 50_000
ID_BLOCK_BITS = 16  # conversation ids are listed in blocks of so many ids
NO_IDS = hashlib.sha256(b"").hexdigest()
FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = (f"conv_id long, depth long, parent_conv_id long, {', '.join(f'{c} long' for c in FIGURES)}, ends_sha256 string, "
          "words long, shard int, side int, parent_side int, shared_before int")
_MERGED = f"ref long, conv_id long, depth long, parent_ref long, {', '.join(f'{c} long' for c in FIGURES)}, ends_sha256 string, shard int, side int"


def dialogues(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns``, an array of ``digest, words``; null role or text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = with_place(conversations.select(
        F.col("conv_id").cast("long"), "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text")))
    rows = rows.select("conv_id", "place", F.regexp_count("text", F.lit(WORD)).alias("words"))
    turns = F.transform(F.sort_array(F.collect_list(F.struct("place", "words"))),
                        lambda t: F.struct(t["place"]["digest"].alias("digest"), t["words"].alias("words")))
    return rows.groupBy("conv_id").agg(turns.alias("turns"))


def _digest_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined ids of each path from its sorted blocks."""
    path, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch["path_key"], batch["ids"]):
            if key != path:
                if path is not None:
                    done.append((path, digest.hexdigest()))
                path, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["path_key", "ends_sha256"])
    if path is not None:
        yield pd.DataFrame([(path, digest.hexdigest())], columns=["path_key", "ends_sha256"])


def distinct_paths(talks: DataFrame) -> DataFrame:
    """Each distinct sequence of turns: members, smallest ``conv_id`` and the digest of all their ids."""
    key = F.md5(F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), ""))
    rows = stored(talks.withColumn("path_key", key), "dialogues")
    blocks = (rows.groupBy("path_key", F.shiftright("conv_id", ID_BLOCK_BITS).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))
    ends = blocks.repartition("path_key").sortWithinPartitions("path_key", "block").mapInPandas(
        _digest_ids, "path_key string, ends_sha256 string")
    paths = rows.groupBy("path_key").agg(F.first("turns").alias("turns"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return paths.join(ends, "path_key").drop("path_key")


def pack(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BASE and CHECK of the trie of sorted sequences ``ids[start:start + length]``; node 0 is the root.

    Nodes with several children take fresh cells at the end, and those with a
    single child fill the cells left free between them.
    """
    base, check = np.zeros(1, np.int64), np.full(1, -1, np.int64)
    free = np.zeros(0, np.int64)
    at = np.zeros(len(starts), np.int64)
    for depth in range(int(lengths.max(initial=0))):
        rows = np.flatnonzero(lengths > depth)
        parent, turn = at[rows], ids[starts[rows] + depth]
        new = np.r_[True, (parent[1:] != parent[:-1]) | (turn[1:] != turn[:-1])]
        parents, turns = parent[new], turn[new]
        first = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        owner, kids = parents[first], np.diff(np.r_[first, len(parents)])
        low, high = np.minimum.reduceat(turns, first), np.maximum.reduceat(turns, first)
        width = np.where(kids > 1, high - low + 1, 0)
        cells = len(base) + np.cumsum(width) - width
        grown = len(base) + int(width.sum())
        alone = np.flatnonzero(kids == 1)
        taken = np.zeros(grown - len(base), bool)
        many = np.repeat(kids > 1, kids)
        bases = cells - low
        taken[(np.repeat(bases, kids) + turns)[many] - len(base)] = True
        free = np.r_[free, len(base) + np.flatnonzero(~taken)]
        extra = max(0, len(alone) - len(free))
        free = np.r_[free, np.arange(grown, grown + extra)]
        bases[alone] = free[:len(alone)] - low[alone]
        free = free[len(alone):]
        base = np.r_[base, np.zeros(grown + extra - len(base), np.int64)]
        check = np.r_[check, np.full(len(base) - len(check), -1, np.int64)]
        base[owner] = bases
        cell = np.repeat(bases, kids) + turns
        check[cell] = parents
        at[rows] = cell[np.cumsum(new) - 1]
    return base, check


def walk(base: np.ndarray, check: np.ndarray, ids: np.ndarray, starts: np.ndarray,
         lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Follow all sequences at once: per depth, the sequences that reach it and their nodes."""
    rows, at = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    yield rows, at
    for depth in range(int(lengths.max(initial=0))):
        keep = lengths[rows] > depth
        rows, before = rows[keep], at[keep]
        at = base[before] + ids[starts[rows] + depth]
        if (check[at] != before).any():
            raise ValueError("a sequence leaves the trie")
        yield rows, at


def _shard_nodes(paths: pa.Table) -> pa.Table:
    """All nodes of one shard; those shared with a neighbour have a ``side`` and partial figures."""
    paths = paths.sort_by("place")
    column = lambda name: paths[name].to_numpy()
    turns = paths["turns"].combine_chunks()
    lengths = turns.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    flat = turns.flatten()
    words = flat.field("words").to_numpy(zero_copy_only=False)
    codes = flat.field("digest").dictionary_encode().indices.to_numpy(zero_copy_only=False)
    level = np.argsort(np.arange(len(flat)) - np.repeat(starts, lengths), kind="stable")
    ids = np.empty(len(flat), np.int64)
    ids[level] = pd.factorize(codes[level])[0]  # children of a node get neighbouring numbers

    base, check = pack(ids, starts, lengths)
    size = len(base)
    depth, said = np.full(size, -1), np.zeros(size, np.int64)
    members, smallest = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    ends = np.full(size, None, object)
    first_path, last_path, levels = [], [], []
    convs, ids_of, digests = column("n_convs"), column("conv_id"), column("ends_sha256")
    for d, (rows, at) in enumerate(walk(base, check, ids, starts, lengths)):
        np.add.at(members, at, convs[rows])
        np.minimum.at(smallest, at, ids_of[rows])
        depth[at] = d
        if d:
            said[at] = words[starts[rows] + d - 1]
        done = lengths[rows] == d
        ends[at[done]] = digests[rows[done]]
        levels.append(np.unique(at))
        first_path += [at[0]] if len(rows) and rows[0] == 0 else []
        last_path += [at[-1]] if len(rows) and rows[-1] == len(starts) - 1 else []

    before, after = int(column("shared_before")[0]), int(column("shared_after")[0])
    side = np.full(size, -1)
    side[last_path[:after + 1]] = 1
    side[first_path[:before + 1]] = 0
    children = np.bincount(check[(check >= 0) & (side < 0)], minlength=size)
    inner = side < 0
    leaves = (inner & (children == 0)).astype(np.int64)
    saved = np.where(inner, (members - 1) * said, 0)
    for nodes in reversed(levels[1:]):
        nodes = nodes[inner[nodes]]
        np.add.at(leaves, check[nodes], leaves[nodes])
        np.add.at(saved, check[nodes], saved[nodes])

    nodes = np.flatnonzero(depth >= 0)
    up = np.maximum(check[nodes], 0)
    masked = lambda values, null: pa.array(values, mask=null)
    shared_parent = (side[up] >= 0) | (nodes == 0)
    return pa.table({
        "conv_id": smallest[nodes], "depth": depth[nodes], "parent_conv_id": masked(smallest[up], shared_parent),
        "n_convs": members[nodes], "n_children": children[nodes], "n_leaves": leaves[nodes], "saved_tokens": saved[nodes],
        "ends_sha256": pa.array(ends[nodes], pa.string()), "words": said[nodes],
        "shard": np.full(len(nodes), column("shard")[0], np.int32), "side": masked(side[nodes].astype(np.int32), inner[nodes]),
        "parent_side": masked(side[up].astype(np.int32), ~shared_parent | (nodes == 0)),
        "shared_before": np.full(len(nodes), before, np.int32)})


def _merge_borders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the partial figures of shared nodes, given in shard order, side by side, from the root down.

    Gives one row per node with its figures, and one per partial row (with its
    shard and side) that names the node.
    """
    branch: list[dict] = []
    refs, shard = 0, None

    def close(depth: int) -> Iterator[tuple]:
        while len(branch) > depth:
            node = branch.pop()
            node["n_leaves"] += node["n_children"] == 0
            node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
            if branch:
                for name in ("n_leaves", "saved_tokens"):
                    branch[-1][name] += node[name]
            yield (node["ref"], node["conv_id"], len(branch), branch[-1]["ref"] if branch else None,
                   *(node[c] for c in FIGURES), node["ends_sha256"], None, None)

    columns = [c.split()[0] for c in _MERGED.split(", ")]
    frame = lambda rows: pd.DataFrame(rows, columns=columns).astype({c: "Int64" for c in columns if c != "ends_sha256"})
    for batch in batches:
        out = []
        for row in batch.to_dict("records"):
            if row["shard"] != shard:
                shard = row["shard"]
                out += close(row["shared_before"] + 1)
            if row["side"] == 1:
                out += close(row["depth"])
            if row["depth"] == len(branch):
                if branch:
                    branch[-1]["n_children"] += 1
                branch.append({**row, "ref": refs})
                refs += 1
            else:
                node = branch[row["depth"]]
                for name in FIGURES:
                    node[name] += row[name]
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                node["ends_sha256"] = node["ends_sha256"] or row["ends_sha256"]
            out.append((branch[row["depth"]]["ref"], None, row["depth"], None, *[None] * 5, row["shard"], row["side"]))
        yield frame(out)
    yield frame(list(close(0)))


def _common(one: str, other: str):
    """How many turns two sequences have in common at their beginning."""
    same = F.zip_with(one, other, lambda a, b: a["digest"].eqNullSafe(b["digest"]))
    return F.coalesce(F.when(F.array_position(same, False) > 0, F.array_position(same, False) - 1).otherwise(F.size(same)), F.lit(0)).cast("int")


def prefix_nodes(talks: DataFrame, shard_paths: int = SHARD_PATHS) -> DataFrame:
    """Every distinct beginning of the dialogues' turns, from the empty one on.

    A node is named by its smallest member and its depth.  ``n_convs`` counts
    the dialogues that begin so, ``n_leaves`` the childless nodes below or at
    it, ``saved_tokens`` the words that its subtree stores once instead of per
    dialogue, and ``ends_sha256`` digests the ids of the dialogues that end
    there.  Without dialogues there are no nodes.
    """
    paths = stored(distinct_paths(talks), "paths")
    shards = paths.count() // shard_paths + 1
    cut = stored(paths.repartitionByRange(shards, "turns").sortWithinPartitions("turns")
                 .select("*", F.spark_partition_id().alias("shard"), F.monotonically_increasing_id().alias("place")), "shards")
    borders = cut.groupBy("shard").agg(F.min_by("turns", "place").alias("first"), F.max_by("turns", "place").alias("last"))
    order = Window.orderBy("shard")
    borders = (borders.withColumn("previous", F.lag("last").over(order)).withColumn("next", F.lead("first").over(order))
               .select("shard", _common("previous", "first").alias("shared_before"), _common("last", "next").alias("shared_after")))
    nodes = stored(cut.join(borders, "shard").groupBy("shard").applyInArrow(_shard_nodes, _NODES), "nodes")

    shared = nodes.where("side is not null").repartition(1).sortWithinPartitions("shard", "side", "depth")
    merged = stored(shared.mapInPandas(_merge_borders, _MERGED), "borders")
    top = merged.where("shard is null").drop("shard", "side")
    names = top.select("ref", F.col("conv_id").alias("top_id"))
    upper = top.join(names.withColumnRenamed("ref", "parent_ref"), "parent_ref", "left").withColumnRenamed("top_id", "parent_conv_id")
    parents = merged.where("shard is not null").select("ref", "shard", "side", "depth").join(names, "ref").select(
        "shard", F.col("side").alias("parent_side"), (F.col("depth") + 1).alias("depth"), "top_id")
    lower = nodes.where("side is null").join(parents, ["shard", "parent_side", "depth"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "top_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *FIGURES, F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")]
    return upper.select(columns).union(lower.select(columns))
