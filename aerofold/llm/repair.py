"""Repair the structure of conversations with the fewest edits.

A well-formed conversation is an optional system turn and then pairs of a user
and an assistant turn, or nothing at all.  Turns may be kept, given another
role, deleted or inserted; blank turns and repeats of an earlier turn must go.

1. Every turn becomes one symbol for its role and fault.  Conversations are cut
   into blocks, and equal symbol sequences are solved once for all of them.
2. Re-Pair replaces frequent neighbours in the sequences by rules.  Each rule
   has one min-plus matrix: the cheapest edits that lead from any state of the
   role grammar to any other, their letters kept as a rope that shares the
   ropes of its two parts.
3. A conversation's edits follow from its blocks' matrices in order, and are
   then applied to its turns as they stream by.

Edits are written as K (keep), R (other role), D (delete) and I (insert).  Of
equally cheap edits the alphabetically first are taken.  Turns are ordered by
number, nulls first, then by role and text; a null role or text is one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofold.llm.tables import stored
from aerofold.llm.turns import with_place

SPACE = " \t\n\x0b\x0c\r"
BLOCK_BITS = 12          # turns of a block: 4096
BATCH_SYMBOLS = 100_000  # that share one grammar
LEAST_USES = 8           # of a pair that becomes a rule
MOST_RULES = 20_000
FIRST_RULE = 0x4000      # rules are characters from here on

# States of the role grammar: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # by an inserted or renamed turn
ROLES = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, RENAME, TRUNCATED = 3, 2, 2, 1  # costs
LEGAL = {"su", "ua", "au"}

Matrix = list  # of (cost, rope) or None, by 4 * from + to


def _leaves(rope) -> Iterator[str]:
    stack = [rope]
    while stack:
        part = stack.pop()
        if isinstance(part, tuple):
            stack += reversed(part)
        elif part:
            yield part


def _not_after(one, other) -> bool:
    """Whether one rope's letters come before another's, or are the same."""
    left, right = _leaves(one), _leaves(other)
    a, b = next(left, ""), next(right, "")
    while a and b:
        n = min(len(a), len(b))
        if a is not b and a[:n] != b[:n]:
            return a < b
        a, b = a[n:] or next(left, ""), b[n:] or next(right, "")
    return not a


def _better(one, other):
    if one is None or other is None:
        return one or other
    if one[0] != other[0]:
        return min(one, other, key=lambda e: e[0])
    return one if _not_after(one[1], other[1]) else other


def _inserted(state: int) -> Iterator[tuple[int, int, str]]:
    """States within reach of insertions alone, with cost and letters."""
    yield state, 0, ""
    seen, letters = {state}, ""
    while NEXT[state] not in seen:
        state, letters = NEXT[state], letters + "I"
        seen.add(state)
        yield state, INSERT * len(letters), letters


def turn_matrix(symbol: str) -> Matrix:
    """Cheapest edits for one turn, with insertions before it.

    The symbol is the role's initial (x for other roles), in upper case if the
    text is truncated, or d if the turn must be deleted.
    """
    out: Matrix = [None] * 16
    role, late = symbol.lower(), TRUNCATED if symbol.isupper() else 0
    for start in STATES:
        for at, cost, letters in _inserted(start):
            edits = [(at, DELETE, "D")]
            if symbol != "d":
                edits.append((NEXT[at], RENAME + late, "R"))
                if (role == "s" and at == START) or role == ROLES[NEXT[at]][0]:
                    edits.append((SYSTEM if role == "s" else NEXT[at], late, "K"))
            for end, more, letter in edits:
                out[4 * start + end] = _better(out[4 * start + end], (cost + more, letters + letter))
    return out


def joined(one: Matrix, other: Matrix, starts=STATES) -> Matrix:
    """Min-plus product: the edits of two stretches of turns, one after the other."""
    out: Matrix = [None] * 16
    for start in starts:
        for middle in STATES:
            first = one[4 * start + middle]
            for end in STATES if first else ():
                second = other[4 * middle + end]
                if second:
                    best = out[4 * start + end]
                    cost = first[0] + second[0]
                    if best is None or cost <= best[0]:
                        out[4 * start + end] = _better(best, (cost, (first[1], second[1])))
    return out


NOTHING: Matrix = [(0, "") if i % 5 == 0 else None for i in range(16)]


def compress(sequences: list[str]) -> tuple[list[str], list[tuple[str, str]]]:
    """Re-Pair: the sequences with frequent pairs replaced, and the pair behind each rule."""
    text, rules = "\n".join(sequences), []
    while len(rules) < MOST_RULES:
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        pairs = (codes[:-1] << 32 | codes[1:])[(codes[:-1] != 10) & (codes[1:] != 10)]
        found, uses = np.unique(pairs, return_counts=True)
        if not len(found) or uses.max() < LEAST_USES:
            break
        pair = int(found[uses.argmax()])
        rules.append((chr(pair >> 32), chr(pair & 0xFFFFFFFF)))
        text = text.replace("".join(rules[-1]), chr(FIRST_RULE + len(rules) - 1))
    return text.split("\n"), rules


def solve(sequences: list[str]) -> list[Matrix]:
    """The matrix of each symbol sequence, evaluated from the grammar's rules upwards."""
    short, rules = compress(sequences)
    known = {symbol: turn_matrix(symbol) for symbol in "suaxSUAXd"}
    for i, (one, other) in enumerate(rules):
        known[chr(FIRST_RULE + i)] = joined(known[one], known[other])
    out = []
    for sequence in short:
        matrix = NOTHING
        for symbol in sequence:
            matrix = joined(matrix, known[symbol])
        out.append(matrix)
    return out


def _solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        part = (batch["symbols"].str.len().cumsum() // BATCH_SYMBOLS).to_numpy()
        for _, sequences in batch["symbols"].groupby(part):
            solved = solve(sequences.tolist())
            yield pd.DataFrame({
                "symbols": sequences.to_numpy(),
                "costs": [[e[0] if e else None for e in m] for m in solved],
                "edits": [["".join(_leaves(e[1])) if e else None for e in m] for m in solved]})


def _choose_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow each conversation's blocks in order to its cheapest well-formed end."""
    conv, best, last, illegal = None, NOTHING, "", 0

    def chosen() -> tuple:
        ends = [None]
        for state in (START, SYSTEM, USER, ASSISTANT):
            for end, cost, letters in _inserted(state) if best[state] else ():
                if end in (START, ASSISTANT):
                    ends.append((best[state][0] + cost, (best[state][1], letters)))
        winner = None
        for end in ends:
            winner = _better(winner, end)
        return conv, illegal, winner[0], "".join(_leaves(winner[1]))

    for batch in batches:
        done = []
        for key, initials, costs, edits in zip(batch["conv_id"], batch["initials"], batch["costs"], batch["edits"]):
            if key != conv:
                if conv is not None:
                    done.append(chosen())
                conv, best, last, illegal = key, NOTHING, "", 0
            run = last + initials
            illegal += sum(a + b not in LEGAL for a, b in zip(run, run[1:]))
            last = initials[-1]
            block = [None if text is None else (int(cost), text) for cost, text in zip(costs, edits)]
            best = block if best is NOTHING else joined(best, block, (START,))
        yield pd.DataFrame(done, columns=["conv_id", "illegal", "cost", "audit"])
    if conv is not None:
        yield pd.DataFrame([chosen()], columns=["conv_id", "illegal", "cost", "audit"])


def _filled(turns: DataFrame) -> DataFrame:
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    return with_place(turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text")))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that repair it.

    ``gaps`` counts the turn numbers missing between the first and the last.
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault,
    and ``illegal`` the neighbours whose roles may not follow each other.
    """
    initial = F.substring("role", 1, 1)
    end = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    rows = _filled(turns).select(
        "conv_id", "turn", "place", "digest", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("truncated"), F.monotonically_increasing_id().alias("copy"))
    # A long conversation is spread over neighbouring tasks.
    rows = (rows.repartitionByRange("conv_id", "place", "copy").sortWithinPartitions("conv_id", "place", "copy")
            .drop("place", "copy").withColumn("at", F.monotonically_increasing_id()))
    rows = stored(rows, "turns")
    repeated = (rows.groupBy("conv_id", "digest").agg(F.min("at").alias("first_at"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("at") > F.col("first_at"), "duplicate").when(F.col("truncated"), "truncated"))
    rows = rows.join(repeated, ["conv_id", "digest"], "left").withColumn("fault", fault)
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper("initial"))
              .otherwise(F.col("initial")))
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    blocks = (rows.groupBy("conv_id", F.shiftright("at", BLOCK_BITS).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("at", symbol.alias("symbol"), "initial"))).alias("turns"),
                   count("blank"), count("duplicate"), count("truncated")))
    blocks = stored(blocks.withColumns({"symbols": F.array_join("turns.symbol", ""), "initials": F.array_join("turns.initial", "")})
                    .drop("turns"), "blocks")
    solved = stored(blocks.select("symbols").distinct().mapInPandas(
        _solve_batches, "symbols string, costs array<long>, edits array<string>"), "solved")
    edits = (blocks.select("conv_id", "block", "symbols", "initials").join(solved, "symbols").drop("symbols")
             .repartition("conv_id").sortWithinPartitions("conv_id", "block")
             .mapInPandas(_choose_edits, "conv_id long, illegal long, cost long, audit string"))
    faults = blocks.groupBy("conv_id").agg(*(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")))
    gaps = turn_gaps(turns)
    return edits.join(faults, "conv_id").join(gaps, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def turn_gaps(turns: DataFrame) -> DataFrame:
    """Missing turn numbers per conversation; 0 if it has no numbers."""
    numbers = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long")).distinct()
    return numbers.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))


def _edit_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply each conversation's edits, which come first, to the turns that follow."""
    conv, audit, at, state, position = None, "", 0, START, 0
    columns = ["conv_id", "position", "role", "text", "edit"]
    for batch in batches:
        out: list[tuple] = []

        def insert() -> None:
            nonlocal at, state, position
            while audit[at:at + 1] == "I":
                at, state = at + 1, NEXT[state]
                out.append((conv, position, ROLES[state], "", "I"))
                position += 1

        for key, edits, role, text in zip(batch["conv_id"], batch["audit"], batch["role"], batch["text"]):
            if edits is not None:
                conv, audit, at, state, position = key, edits, 0, START, 0
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    state = SYSTEM if edit == "K" and role[0] == "s" else NEXT[state]
                    out.append((conv, position, ROLES[state] if edit == "R" else role, text, edit))
                    position += 1
            insert()
        yield pd.DataFrame(out, columns=columns)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the edits of :func:`plan_repairs`, each conversation in order within one partition.

    Columns: conv_id, position from 0, role, text, and the edit that made the turn.
    """
    texts = _filled(turns).select("conv_id", "place", F.lit(None).cast("string").alias("audit"), "role", "text")
    none = F.lit(None)
    plans = repairs.select("conv_id", none.cast(texts.schema["place"].dataType).alias("place"), "audit",
                           none.cast("string").alias("role"), none.cast("string").alias("text"))
    return (plans.union(texts).repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInPandas(_edit_turns, "conv_id long, position long, role string, text string, edit string"))
