"""Similar sets, repeated spans, neighbours, leaks, URL rules and licences on small rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casetrail.llm import decontaminate, licences, neighbours, repeats, similar_sets, url_rules
from casetrail.llm.text_bytes import RollingHash

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "si", "to") for b in ("ban", "dor", "fil", "gem", "hus", "jat")]


def prose(rng, count):
    return " ".join(rng.choice(WORDS) for _ in range(count))


def edited(rng, text, edits):
    words = text.split()
    for at in rng.sample(range(len(words)), edits):
        words[at] = rng.choice(WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    bases = [prose(rng, n) for n in (9, 30, 60, 120, 300, 900)]
    made = [edited(rng, base, edits) for base in bases for edits in (0, 0, 1, 1, 2, 3, len(base.split()) // 20)]
    passage = prose(rng, 90)
    made += [f"{prose(rng, 40)} {passage} {prose(rng, 40)}" for _ in range(5)] + ["Ka LO", "ka lo", "ka", "", " \n", None, "ab" * 700]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, kept string")


@pytest.mark.parametrize("size,numerator,denominator", [(3, 90, 100), (5, 8, 10)])
def test_components_equal_all_pairs(docs, texts, size, numerator, denominator):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if sets[a] and denominator * shared >= numerator * (len(sets[a]) + len(sets[b]) - shared):
                    least[a] = least[b] = min(least[a], least[b])
    found = similar_sets.similar_documents(docs, size, numerator, denominator).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), least[i]) for i, s in sets.items()}


def test_blocks_of_a_large_cluster_lose_no_link(spark, monkeypatch):
    rng = random.Random(8)
    base = prose(rng, 60)
    far = edited(rng, base, 9)
    texts = [edited(rng, text, edits) for text in (base, far) for edits in range(5) for _ in range(6)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = similar_sets.similar_documents(rows, 2, 8, 10).collect()
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", 7)
    monkeypatch.setattr(similar_sets, "BLOCK_SKETCHES", 7)
    monkeypatch.setattr(similar_sets, "HUBS", 2)
    assert sorted(similar_sets.similar_documents(rows, 2, 8, 10).collect()) == sorted(whole)
    assert len({r["component_id"] for r in whole}) > 2


def test_sets_of_a_chain_meet_their_neighbours_only(spark, monkeypatch):
    rng = random.Random(9)
    words = [f"{word}{i}" for i, word in enumerate(prose(rng, 2500).split())]
    compared, met = similar_sets._compared_sketches, []

    def counted(placed, *rest):
        met.append(placed.agg(F.sum(F.size("tasks"))).first()[0] or 0)
        return compared(placed, *rest)

    monkeypatch.setattr(similar_sets, "_compared_sketches", counted)
    for name in ("BLOCK_SETS", "BLOCK_SKETCHES"):
        monkeypatch.setattr(similar_sets, name, 7)
    sums = []
    for count in (60, 240):
        met.clear()
        texts = [" ".join(words[10 * i : 10 * i + 60]) for i in range(count)]  # neighbours share 0.7 of their words
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        assert all(r["component_id"] == r["doc_id"] for r in similar_sets.similar_documents(rows, 2, 8, 10).collect())
        sums.append(sum(met))
    assert 0 < sums[1] < 6 * sums[0]


def test_repeated_spans_equal_all_windows(docs, texts):
    span, raw = repeats.SPAN, {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(t[k : k + span] for t in raw.values() for k in range(len(t) - span + 1))
    for row in repeats.remove_repeats(docs).collect():
        text = raw[row["doc_id"]]
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - span + 1):
            if count[text[k : k + span]] > 1:
                gone[k : k + span] = True
        assert bytes(row["kept"]) == bytes(b for b, g in zip(text, gone) if not g)
        assert row["n_removed"] == gone.sum() and row["n_spans"] == (np.diff(np.r_[0, gone.astype(int)]) == 1).sum()


def test_unlike_strings_around_a_common_core_stay(spark):
    rng = random.Random(5)
    letters = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100_000))
    hashes, starts = RollingHash(), np.arange(len(letters) - repeats.CORE)
    sums = hashes.sums(np.frombuffer(letters.encode(), np.uint8))
    lowest = int(hashes.ranges(sums, starts, starts + repeats.CORE).argmin())
    core = letters[lowest : lowest + repeats.CORE]
    tails = sorted("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=repeats.SPAN)) for _ in range(130))
    # The letter before the core and the place in the order of what follows are each other's in pairs of texts.
    texts = [f"{chr(220 - place) if 98 <= place <= 122 else '-'}{core}{tail}" for place, tail in enumerate(tails, 1)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in repeats.remove_repeats(rows).collect()}
    assert kept == dict(enumerate(texts))


def test_repeated_words_go_however_short(spark):
    rng = random.Random(6)
    passage, short, blob = prose(rng, 51), prose(rng, 50), "x" * 5 + "".join(rng.choices("abcdef", k=500))
    short = " ".join(word[:3] for word in short.split())
    passage = " ".join(word[:4] for word in passage.split())
    texts = [f"Début {i} {part} {i} fin" for part in (passage, short, blob) for i in range(2)] + [passage.replace(" ", "\n"), "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in repeats.remove_repeats(rows, True, 51).collect()}
    gone = {0: "Début 0  0 fin", 1: "Début 1  1 fin", 4: "Début 00 fin", 5: "Début 11 fin", 6: ""}
    assert len(passage) < repeats.SPAN
    assert kept == {i: gone.get(i, text or "") for i, text in enumerate(texts)}


def test_runs_merge_in_order_with_common_prefixes():
    rng = random.Random(3)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(9))) for _ in range(n)) for n in (0, 1, 30, 17, 5)]
    coded = [zip(shared.tolist(), rests) for shared, rests in map(repeats.front_code, runs)]
    streams, merged = [iter(r) for r in runs], []
    for run, shared in repeats.merge_runs(coded):
        text = next(streams[run])
        assert not merged or text[:shared] == merged[-1][:shared] and text[shared : shared + 1] >= merged[-1][shared : shared + 1]
        merged.append(text)
    assert merged == sorted(sum(runs, []))


def test_neighbours_reach_nine_tenths_of_the_nearest(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 16)).astype(np.float32)
    vectors[200:240] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16), (None, [1.0] * 16)]
    found = neighbours.search(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect()
    scores = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query in range(0, 300, 20):
        nearest = [i for i in np.lexsort((np.arange(300), -scores[query])) if i != query][:20]
        got = [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])]
        assert len(got) == 20
        hits += len(set(got) & set(nearest))
    assert hits >= 0.9 * 20 * 15


def test_few_vectors_are_all_found(spark):
    rows = [(i, [float(i == j) - 0.1 for j in range(8)]) for i in range(6)]
    found = neighbours.search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0).collect()
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"])] == [1, 2, 3, 4, 5]


def test_leaks_are_found_with_other_values_too(spark):
    item = "a train leaves with Anna at 7 km from the old mill and Anna meets 12 friends near the river"
    texts = [
        f"Some words before. {item}. Some after.",
        item.replace("Anna", "Boris").replace("12", "40"),
        item.replace("Anna", "Boris", 1),  # one name for the other only once: not the same question
        "a train leaves the old mill and meets no one near the river at all today or tomorrow",
        "", None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(5, item), (6, None), (7, "short")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["changed"]) for r in decontaminate.find_leaks(docs, items).collect()} == {(0, 5, False), (1, 5, True)}
    assert decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_beside_other_versions_of_the_item(spark):
    item = "a train leaves with Anna at 7 km from the old mill and Anna meets 12 friends near the river"
    numbers = "add up these now " + " ".join(map(str, range(20, 34))) + " and name the sum"
    put_in = item.replace("from the old", "from the very old")
    texts = [f"{item}. Later {item.replace('12', '40')}.", f"So {numbers}.", put_in]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(5, item), (6, numbers)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["share"], r["changed"]) for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {(0, 5): (1.0, False), (1, 6): (1.0, False), (2, 5): (1.0, False)}


def test_short_leaks_are_found_at_every_place(spark):
    items = ["name the longest river", "which of these birds can not fly far", "12 km", "?"]
    texts = [f"{'so ' * before}{item} then" for item in items[:3] for before in range(4)] + ["30 km", "name the river", "", "longest"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    listed = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, listed).collect()}
    assert found == {(4 * item + before, item) for item in range(3) for before in range(4)}


def test_url_rules(spark):
    listed = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")], "host string, path string, verdict string")
    urls = {
        "http://EXAMPLE.org/en/17?x=/": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://a.example.org/en/2#t": ("a.example.org", "/en/2", "org/", "allow"),
        "http://notcom/de/": ("notcom", "/de/", None, "allow"),
        "http://x.com/de/?q": ("x.com", "/de/", "com/de/", "block"),
        "http://x.org?y": ("x.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*urls, *urls])], "page_id long, url string, rule string")
    found = url_rules.judge_urls(pages, listed).collect()
    assert len(found) == 14
    assert all((r["host"], r["path"], r["rule"], r["verdict"]) == urls[r["url"]] for r in found)


def test_licences_are_inherited_from_the_nearest_folder(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
        ("a/x.txt", "no notice"),
        ("a/b/c/y.txt", None),
        ("a/b/z.txt", "text\nThis work is licensed under the GNU General Public License, version 3."),
        ("q/w.txt", ""),
        (None, "text"),
    ]
    files = spark.createDataFrame([(*r, 0.0) for r in rows], "path string, text string, score double")
    found = {r["path"]: (r["licence"], r["licence_from"]) for r in licences.scan_licences(files).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/b/COPYING": ("Apache-2.0", "a/b/COPYING"),
        "a/x.txt": ("MIT", "a"),
        "a/b/c/y.txt": ("Apache-2.0", "a/b"),
        "a/b/z.txt": ("GPL-3.0", "a/b/z.txt"),
        "q/w.txt": (None, None),
        None: (None, None),
    }


def test_sketches_never_part_sets_further_than_they_are():
    rng = np.random.default_rng(5)
    for size in (1, 40, 900):
        both = rng.integers(0, 1 << 63, size).astype(np.uint64)
        one, other = (np.append(both, rng.integers(0, 1 << 63, size // 8).astype(np.uint64)) for _ in range(2))
        wide, narrow = similar_sets._sketch(one, 4 * size), similar_sets._sketch(other, size)
        folded = similar_sets._folded(wide, len(narrow))
        assert folded.tobytes() == similar_sets._sketch(one, size)
        apart = np.bitwise_count(folded ^ similar_sets._folded(narrow, len(narrow))).sum()
        assert apart <= len(np.setxor1d(one, other))
