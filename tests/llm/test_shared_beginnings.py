"""Shared beginnings of conversations against a plain trie of Python dictionaries."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from aerofold.llm import trie

SCHEMA = "conv_id long, turn long, role string, text string, turns string"


def dialogues(rows):
    talks: dict = {}
    for conv, turn, role, text, *_ in rows:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(rows)] for c, rows in talks.items()}


def model(rows):
    """conv_id, depth, parent, members, children, leaves, saved tokens and digest of every node."""
    members: dict = {}
    for c, turns in dialogues(rows).items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append((c, len(turns)))
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    words = lambda p: len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
    kids = {p: sum(len(q) == len(p) + 1 for q in below[p]) for p in members}
    return sorted((min(m)[0], len(p), min(members[p[:-1]])[0] if p else -1, len(m), kids[p],
                   sum(kids[q] == 0 for q in below[p]), sum((len(members[q]) - 1) * words(q) for q in below[p]),
                   hashlib.sha256(",".join(str(c) for c, n in sorted(m) if n == len(p)).encode()).hexdigest())
                  for p, m in members.items())


def found(nodes):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
                   r.n_leaves, r.saved_tokens, r.ends_sha256) for r in nodes.collect())


def nodes_of(spark, rows, **options):
    table = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)
    return trie.prefix_nodes(trie.dialogues(table), **options)


@pytest.mark.parametrize("shard_paths", [3, 50_000])
def test_nodes_equal_a_plain_trie(spark, shard_paths):
    # Made-up turns: few texts, so that beginnings repeat, with nulls and repeated rows.
    rnd = np.random.default_rng(5)
    texts = ["yes", "no thanks", "", None, "tell me  more\n"]
    rows = [(c, None if t == 0 and c % 7 == 0 else t, ["user", "assistant", None][int(rnd.integers(2 + (c % 9 == 0)))],
             texts[int(rnd.integers(len(texts)))]) for c in range(90) for t in range(int(rnd.integers(1, 7)))]
    rows += rows[:5] + [(200 + i, 0, "user", "hello") for i in range(40)]
    assert found(nodes_of(spark, rows, shard_paths=shard_paths)) == model(rows)


def test_a_long_conversation_and_no_conversations(spark):
    rows = [(c, t, "user", f"made-up turn {t}") for c in (20, 21) for t in range(600 + c)]
    assert found(nodes_of(spark, rows, shard_paths=1)) == model(rows)
    assert nodes_of(spark, []).count() == 0


def test_packed_arrays_hold_every_sequence_and_nothing_else():
    sequences = sorted({tuple(s) for s in np.random.default_rng(1).integers(0, 4, (60, 5)).tolist()} | {(0,), (0, 1), ()})
    lengths = np.array([len(s) for s in sequences])
    flat, starts = np.array([t for s in sequences for t in s]), np.cumsum(lengths) - lengths
    base, check = trie.pack(flat, starts, lengths)
    reached = {int(n) for _, at in trie.walk(base, check, flat, starts, lengths) for n in at}
    assert len(reached) == len({s[:d] for s in sequences for d in range(len(s) + 1)}) == (check >= 0).sum() + 1
