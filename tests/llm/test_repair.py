"""Conversation repair against an exhaustive search, and its results on small tables."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd

from aerofold.llm import repair

# Made-up turns of a made-up conversation.
TURNS = [(1, 0, "assistant", "Hello."), (1, 1, "user", "What is a tide?"), (1, 2, "user", "What is a tide?"),
         (1, 4, "assistant", "The sea rises and"), (1, 5, "user", " "), (2, None, None, None), (3, 7, "system", "Be brief.")]
SCHEMA = "conv_id long, turn long, role string, text string, place string, audit string"


def edited(symbols: str, edits: str) -> tuple[str, int] | None:
    """Role initials and cost after the edits, or None if they do not apply."""
    roles, cost, rest = "", 0, iter(symbols)
    for edit in edits:
        expected = "a" if roles[-1:] == "u" else "u"
        if edit == "I":
            roles, cost = roles + expected, cost + 2
            continue
        symbol = next(rest, None)
        if symbol is None or (symbol == "d" and edit != "D"):
            return None
        roles += {"D": "", "K": symbol.lower(), "R": expected}[edit]
        cost += {"D": 3, "K": 0, "R": 2}[edit] + (edit != "D" and symbol.isupper())
    return None if next(rest, None) else (roles, cost)


def well_formed(roles: str) -> bool:
    pairs = roles.removeprefix("s")
    return roles == "" or (pairs != "" and pairs == "ua" * (len(pairs) // 2))


def test_cheapest_edits_equal_an_exhaustive_search():
    for symbols in ("".join(s) for n in range(1, 4) for s in itertools.product("suaxAd", repeat=n)):
        tried = [(done[1], "".join(e)) for n in range(len(symbols) + 3) for e in itertools.product("DIKR", repeat=n)
                 if (done := edited(symbols, e)) and well_formed(done[0])]
        matrix = repair.solve([symbols])[0]
        blocks = [([c and c[0] for c in matrix], [c and "".join(repair._leaves(c[1])) for c in matrix])]
        rows = pd.DataFrame([(1, symbols, *b) for b in blocks], columns=["conv_id", "initials", "costs", "edits"])
        got = pd.concat(repair._choose_edits(iter([rows]))).iloc[0]
        assert (got["cost"], got["audit"]) == min(tried), symbols


def test_rules_give_the_same_matrices_as_single_turns():
    rnd = np.random.default_rng(3)
    sequences = ["".join(rnd.choice(list("suaUAd"), n, p=[.05, .4, .4, .05, .05, .05])) for n in rnd.integers(1, 60, 200)]
    assert len(repair.compress(sequences)[1]) > 20
    spelled = lambda m: [e and (e[0], "".join(repair._leaves(e[1]))) for e in m]
    for sequence, matrix in zip(sequences, repair.solve(sequences)):
        plain = repair.NOTHING
        for symbol in sequence:
            plain = repair.joined(plain, repair.turn_matrix(symbol))
        assert spelled(matrix) == spelled(plain)


def test_repaired_turns_with_nulls_repeats_and_clashing_columns(spark):
    table = spark.createDataFrame([(*t, "x", "y") for t in TURNS], SCHEMA)
    repairs = repair.plan_repairs(table)
    got = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    assert got == {1: (1, 1, 1, 1, 1, 9, "IKKDKD"), 2: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 0, 3, "D")}
    turns = repair.repaired_turns(table, repairs).collect()
    assert [tuple(t) for t in turns] == [(1, 0, "user", "", "I"), (1, 1, "assistant", "Hello.", "K"), (1, 2, "user", "What is a tide?", "K"),
                                         (1, 3, "assistant", "The sea rises and", "K")]
    assert repair.plan_repairs(table.limit(0)).count() == 0


def test_a_conversation_of_many_blocks(spark):
    rows = spark.range(20_001).selectExpr("9L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                          "concat('Made-up turn ', id, '.') AS text")
    got = repair.plan_repairs(rows).collect()
    assert [tuple(r) for r in got] == [(9, 0, 0, 0, 0, 0, 2, "K" * 20_001 + "I")]
