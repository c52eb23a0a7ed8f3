"""Operators on document texts, against brute-force versions over small rows.

All texts, people, numbers and addresses below are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerofold.llm import dedup, fingerprint, language, mixing, packing, pii, quality, tokenfile
from aerofold.llm.tables import tokenizer_file
from aerofold.llm.tokens import WordEncoder

SCHEMA = "doc_id long, text string, source string, n_chars long, copies string, spans string"
rnd = random.Random(3)
WORDS = ["".join(rnd.choices("aeioulnrst", k=rnd.randint(2, 8))) for _ in range(400)]


def prose(n: int) -> str:
    return "".join(w + rnd.choice([" "] * 9 + ["\n"]) for w in rnd.choices(WORDS, k=n)).strip()


BASE = prose(300)
NEAR = " ".join(BASE.split(" ")[:-6]) + " and other words at the end"
TEXTS = [None, "", " \n\t", "one", "one", "ONE", BASE, BASE, NEAR, BASE.upper(), prose(40), prose(9000), "x" * 30_000,
         "Ünï çödé  　text\x1cwith spaces", "it's we'll <|endoftext|> 12.5% ...", *(prose(60) for _ in range(12))]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty and very long texts, copies, a missing source, and columns named like results."""
    rows = [(3 * i, t, None if i % 7 == 0 else f"s{i % 3}", None, "c", "s") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_by_word_equals_whole_text():
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        words, whole = WordEncoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
        whole.encode_special_tokens = True
        for text in TEXTS:
            assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_of_letters_go_straight_to_the_model(name, monkeypatch):
    """Splitting takes longer than merging, so only unusual words may be split; the ids stay the tokenizer's own."""
    words, whole, split = WordEncoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name)), []
    pieces = words._pieces
    monkeypatch.setattr(words, "_pieces", lambda word: split.append(word) or pieces(word))
    plain = "Straße ΟΔΟΣ, Ёлка İstanbul... naïve Ǆep WORD word (word) it's e\u0301t\u00e9 x2 ² ʼn word\u0338, =\u0338"
    draw = random.Random(5)
    signs = [*map(chr, range(0x21, 0x530)), *" \n\t.,'" * 40, *"sdtmSTvrel" * 40]
    for text in [plain, *("".join(draw.choices(signs, k=300)) for _ in range(300))]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    split.clear()
    words.encode(" ".join(f"{a}{b}, {b}{a}" for a in WORDS[:50] for b in ("Zürich", "Москва")))
    assert len(split) <= 1


def test_known_words_stay_within_their_room():
    words, plain = (WordEncoder(tokenizer_file("word_bpe_49k.json"), room) for room in (20_000, 10**9))
    for text in [*TEXTS, *(f"often {prose(50)} {i}" for i in range(40))]:
        assert words.encode(text) == plain.encode(text)
        assert len(words._known) + len(words._older) < 400 or len(text) > 1000
    assert "often" in words._known | words._older


def test_texts_are_packed_without_batches_of_thousands(spark):
    """Thousands of long texts at a time would fill a worker; a missing id leaves large ones exact."""
    some = spark.createDataFrame([(None, "no id"), (2**53 + 1, "large id")], "doc_id long, text string")
    packed = packing.packed_sequences(some, tokenizer_file("word_bpe_49k.json"))
    assert {r.doc_id for r in packed.collect()} == {None, 2**53 + 1}
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "MapInArrow" not in plan


def test_packing_is_gapless_and_tight(docs, nothing):
    path = tokenizer_file("word_bpe_49k.json")
    rows = packing.packed_sequences(docs, path).collect()
    places = defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4
        places[r.sequence_id].append((r.offset, r.length))
    for place in places.values():
        ends = np.cumsum([n for _, n in sorted(place)])
        assert [o for o, _ in sorted(place)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert len(places) <= sum(r.length for r in rows) / packing.SEQUENCE_TOKENS + 2
    whole = {r.doc_id: b"" for r in rows}
    for r in sorted(rows, key=lambda r: r.piece):
        assert r.start == len(whole[r.doc_id]) // 4
        whole[r.doc_id] += r.ids
    words = WordEncoder(path)
    assert whole == {3 * i: words.encode(t) + b"\1\0\0\0" for i, t in enumerate(TEXTS)}
    assert packing.packed_sequences(nothing, path).count() == 0


def test_smallest_piece_gives_way_to_a_better_pair():
    sequences = packing.best_two_fit([60, 30, 20, 19], 100)
    assert sorted(map(sorted, sequences)) == [[0, 2, 3], [1]]
    lengths = [rnd.randint(1, 20) for _ in range(500)]
    packed = packing.best_two_fit(lengths, 50)
    assert sorted(i for s in packed for i in s) == list(range(500))
    assert max(sum(lengths[i] for i in s) for s in packed) <= 50 and len(packed) <= sum(lengths) / 50 + 2


def test_token_files_round_trip(spark, docs, nothing, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    more = docs.union(spark.createDataFrame([(None, "no id", None, None, None, None)], SCHEMA))
    got = sorted(tokenfile.read_tokens(tokenfile.write_tokens(more, path, scratch, 50_257), scratch).collect(), key=lambda r: r.start)
    words, start = WordEncoder(path), 0
    for r, (doc_id, text) in zip(got, [(None, "no id"), *((3 * i, t) for i, t in enumerate(TEXTS))], strict=True):
        ids = words.encode(text) + b"\2\0\0\0"
        assert tuple(r) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert tokenfile.read_tokens(tokenfile.write_tokens(nothing, path, scratch, 50_257), scratch).count() == 0


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(docs, nothing, width):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(width, len(words))
        sets[3 * i] = {tuple(words[j:j + k]) for j in range(len(words) - k + 1)} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in dedup.near_duplicates(docs, width).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert dedup.near_duplicates(nothing).count() == 0


def test_large_group_of_borderline_copies_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(dedup, "BLOCK_SHINGLES", 2000)
    draw = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for doc_id in range(150):
        words = list(base)
        for place in draw.sample(range(120), draw.randint(2, 12)):
            words[place] = f"x{draw.randint(0, 30)}"
        rows.append((doc_id, " ".join(words)))
    sets = [set(zip(t.split(), t.split()[1:])) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < 100
    got = dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


def test_buckets_of_repeated_rows_stay_apart(spark):
    words = [f"w{i}" for i in range(60)]
    texts = {0: words, 10: words[:-1] + ["x"], 20: words[:-1] + ["y"]}
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()] * 2, "doc_id long, text string")
    placed = [(band, rep, 59, rep) for band, other in ((1, 10), (2, 20)) for rep in (0, other)] * 2
    known = dedup._sets(rows, rows.select("doc_id").distinct(), 2)
    links = dedup._stray_links(spark.createDataFrame(placed, "band long, rep long, n_shingles long, component long"), known)
    assert {(r.a, r.b) for r in links.collect()} == {(10, 0), (20, 0)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(129, 50), (7, 7)]
    rnd.shuffle(links)
    got = dict(map(tuple, dedup.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 50 for i in [50, *range(100, 130)]}}


def test_fingerprints_recover_the_exact_difference(docs, nothing):
    ordered = [(3 * i, t or "") for i, t in enumerate(TEXTS)][::-1]
    lines = lambda t: set(re.findall(r"[^\n]{1,200}", t)) if len(t) >= 200 else set()
    words = lambda t: set(re.findall(r"[^ \t-\r]{1,8}|^[ \t-\r]+\Z", t)) if len(t) < 400 else set()
    passages = lambda t: lines(t) | words(t)
    alike = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    got = {r.doc_id: r for r in fingerprint.compare_edits(docs).collect()}
    for k, (doc_id, text) in enumerate(ordered):
        after = ordered[(k + 1) % len(ordered)][1]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited == pytest.approx(alike(passages(text), passages(edited)))
        assert row.near_next == pytest.approx(alike(passages(text), passages(after)))
    assert len({r.fingerprint for r in got.values()}) == len({t or "" for t in TEXTS})
    assert fingerprint.compare_edits(nothing).count() == 0


def test_fingerprints_of_long_short_and_repeated_texts(spark):
    long = "\n".join(f"line {i}" for i in range(100_000))
    rows = [(4, long), (3, "one half of this line stays as it is"), (3, "one half of this line stays as it is"), (2, "x" * 20 + " y"), (1, None)]
    got = fingerprint.compare_edits(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == [1, 2, 3, 3, 4]
    assert got[2].fingerprint == got[3].fingerprint != got[1].fingerprint
    assert all(0 < r.near_edited <= 1 for r in got[1:])
    assert got[4].near_edited == pytest.approx(0.5, abs=0.02)  # it keeps half of its lines


PERSONAL = [
    "mail a.b+c@x-1.example.org, or a@b..c@d.example and a@b.c_d@e.f", "call +1 (017) 555-7713 or phone 212 555-0147",
    "hosts 10.0.0.255 999.1.1.1 1.2.3.4.5.6.7.8 and 001.2.3.4", "cards 4111 1111 1111 1111, 4111-1111--1111-1111, 5500005555555559 7",
    "bank account GB82 WEST 1234 5698 7654 32.", "é" * 50 + " 4111111111111111 x@y.zz", "1 " * 20_000, "1.2.3.4 " * 3_000, "a." * 20_000 + "@b" + ".c" * 20_000, None, ""]


def test_personal_data_equals_plain_patterns(spark):
    def luhn(digits: str) -> bool:
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda v: re.sub("[^0-9]", "", v)
    plain = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)}
    texts = [t for t in PERSONAL if not (t or "").startswith("a.a.")]  # the plain email pattern is too slow for that one
    found = pii.find_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for row in found:
        want = [(k, m.start(), m.end()) for k, (p, ok) in plain.items() for m in re.finditer(p, row.text or "") if ok(m[0])]
        assert [tuple(s)[:3] for s in row.pii_spans if s.kind in plain] == want
    added = {(s.kind, row.text[s.start:s.end]) for row in found for s in row.pii_spans if s.kind not in plain}
    assert added == {("iban", "GB82 WEST 1234 5698 7654 32"), ("national_phone", "212 555-0147")}


def test_context_reaches_over_earlier_matches(spark):
    # Numbers made up for the test.
    text = "Phone: 212-555-0100, 212-555-0199" + " and so on" * 5 + " 212-555-0123"
    rows = spark.createDataFrame([(1, text)], "doc_id int, text string")
    assert pii.mask(rows).first().text == "Phone: [NATIONAL_PHONE], [NATIONAL_PHONE]" + " and so on" * 5 + " 212-555-0123"


def test_masking_keeps_the_rest(spark, docs):
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(PERSONAL)], "doc_id int, text string, n_chars int")
    out = {r.doc_id: r for r in pii.mask(rows).collect()}
    assert out[1].text == "call [PHONE] or phone [NATIONAL_PHONE]" and out[1].n_chars == len(out[1].text)
    assert out[5].text == "é" * 50 + " [CARD] [EMAIL]" and out[9].text is None and out[6].text == PERSONAL[6]
    assert pii.mask(docs).columns == docs.columns


def test_mix_meets_targets(spark, docs, nothing):
    rows = [(i, "w " * rnd.choice([0, 1, 5, 40, 400]), rnd.choice(["a", "a", "a", "b", "c", "", None])) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(table).collect()
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    source = {i: s for i, _, s in rows}
    for r in got:
        taken[source[r.doc_id]] += r.taken
        size[source[r.doc_id]] += r["size"]
        target[source[r.doc_id]] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for s, t in target.items():
        assert t <= 2 * size[s] and abs(taken[s] - t) <= 5
    # Sources below their limit share by weight: "", a, b, c, null weigh 3, 1, 2, 3, 1.
    level = {round(target[s] / w, 3) for s, w in zip(["", "a", "b", "c", None], [3, 1, 2, 3, 1]) if target[s] < 2 * size[s] - 1}
    assert len(level) == 1
    assert sorted(got) == sorted(mixing.mix(table.repartition(5)).collect())
    assert mixing.mix(docs).count() == len(TEXTS) and mixing.mix(nothing).count() == 0


def test_quality_of_held_out_documents(spark, docs, nothing):
    good, bad = [prose(80) for _ in range(60)], [" ".join(w.upper() + "!!" for w in prose(80).split()) for _ in range(60)]
    rows = [(i, t, float(i < 60)) for i, t in enumerate(good + bad)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality double")
    model = quality.train(table.select("doc_id", "text"), table.where("doc_id % 3 > 0").select("doc_id", "quality"))
    for r in quality.score(table.where("doc_id % 3 = 0"), model).collect():
        assert (r.score >= 0.5) == (r.quality == 1)
    assert all(0 <= r.score <= 1 for r in quality.score(docs, model).collect())
    none = quality.train(docs, nothing.select("doc_id", F.lit(1).alias("quality")))
    assert none is None and {r.score for r in quality.score(docs, none).collect()} == {0.5}


def test_language_of_held_out_documents(spark, nothing):
    words = {"aa": [w for w in WORDS[:150]], "bb": [w[::-1] + "ka" for w in WORDS[200:350]]}
    rows = [(i, " ".join(rnd.choices(words[lang], k=60)), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.learn(table.where("doc_id % 3 > 0"))
    got = language.identify(table.where("doc_id % 3 = 0"), learned).collect()
    assert all(r.lang_pred == ("aa", "bb")[r.doc_id % 2] and 0 <= r.score <= 1 for r in got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?!")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify(odd, learned).collect()} == {"und"}
    assert language.learn(nothing.withColumn("lang", F.lit("x"))) == {}


def test_language_with_little_text_leaves_the_others_alone(spark):
    draw = random.Random(8)
    words = {"aa": WORDS[:150], "bb": WORDS[100:250]}
    rows = [(i, " ".join(draw.choices(words[lang], k=40)), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    found = []
    for more in ([], [(1001, "5 q", "a0")]):
        table = spark.createDataFrame(rows + more, "doc_id long, text string, lang string")
        learned = language.learn(table.where("doc_id % 5 > 0"))
        assert len(learned["aa"]) > 10_000 and len(learned["bb"]) > 10_000
        got = language.identify(table.where("doc_id % 5 = 0 and doc_id < 1000"), learned).collect()
        found.append({r.doc_id: r.lang_pred for r in got})
    assert found[0] == found[1]
    assert sum(lang == ("aa", "bb")[i % 2] for i, lang in found[1].items()) >= 0.95 * len(found[1])


def test_only_letters_make_a_language_and_marks_stay_with_them(spark):
    assert [language._letters(t).decode() for t in ("½ ² ③", "हिन्दी, 12", "\u0301", "Où?")] == ["", "हिन्दी", "", "où"]


def test_few_long_texts_fill_the_sample(spark):
    # Made up for the test: every text opens with the same long header.
    header = " ".join(f"head{chr(97 + i % 26)}" for i in range(400))
    rows = [(i, header + "\n" + "\n".join(" ".join(rnd.choices(WORDS, k=12)) for _ in range(1500)), "aa") for i in range(10)]
    learned = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))["aa"]
    assert 0.8 * language.SAMPLE_BYTES < len(learned) <= 1.1 * language.SAMPLE_BYTES
    assert learned.count(b"head") < len(learned) / 50


def test_many_short_texts_fill_the_sample(spark):
    table = spark.range(40_000).selectExpr("id as doc_id", "translate(cast(id + 100000 as string), '0123456789', 'abcdefghij') || ' word' as text", "'aa' as lang")
    assert 0.8 * language.SAMPLE_BYTES < len(language.learn(table)["aa"]) <= 1.2 * language.SAMPLE_BYTES
