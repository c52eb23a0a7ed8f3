"""Line rules and document statistics against a plain-Python count."""

from __future__ import annotations

import os
import re

from aerofold.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words, places = WORD.findall(text), {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated), failed)


def test_registered_statistics_equal_a_plain_count(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = rules.judged_documents(spark, folder)
    assert got.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    key = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    assert sorted((key(tuple(r)[:7]) for r in got.collect())) == sorted(key((r.doc_id, *counts(r.text))) for r in rows)
    assert got.where("base_failed and kept").isEmpty()


PROSE = "The ferry left the harbour at noon, and the gulls followed it far out to sea."
DAYS = [" ".join(f"{word}{day}" for word in "On this day the sea was calm and nobody went out".split()) + "." for day in range(4)]
CASES = {
    "clean": ("\n".join(DAYS), True, 0),
    "menu": ("\n".join(["Home", "Next page", *DAYS]), True, 2),
    "mostly links": (PROSE + " It was calm.\n" + "\n".join(f"news{i} | sport{i} | films{i} | music{i} | arts{i}" for i in range(20)), False, 20),
    "notice": (f"{PROSE} It was calm that day.\nAll rights reserved by the harbour office.", True, 1),
    "shouting": (" ".join(f"WORD{i}!!" for i in range(40)), False, 1),
    "no end mark": (" ".join(f"word{i}" for i in range(60)), True, 0),
    "short": ("Only a few words here.", False, 0),
    "repeats itself": ("one two three four five six seven eight nine.\n" * 9, False, 0),
    "symbols in a long text": (" ".join(f"word{i}" for i in range(30_000)) + " a*b", True, 0),
    "empty": ("", False, 0),
    "null": (None, False, 0),
}


def test_lines_and_documents_that_the_rules_reject(spark):
    table = spark.createDataFrame([(i, *CASES[k][:1], "x") for i, k in enumerate(CASES)], "doc_id long, text string, words string")
    got = {r.doc_id: r for r in rules.apply_rules(table).collect()}
    assert {k: (got[i].kept, got[i].lines_removed) for i, k in enumerate(CASES)} == {k: v[1:] for k, v in CASES.items()}
    assert got[list(CASES).index("menu")].clean_text == CASES["menu"][0].split("\n", 2)[2]
    assert rules.apply_rules(table.limit(0)).count() == 0
