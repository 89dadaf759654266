"""De-duplication, repeated passages and near copies against plain Python on small rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm import repeats
from quarry.llm.components import components, stored
from quarry.llm.exact_dedup import drop_copies, text_copies
from quarry.llm.near_dedup import drop_near_copies, near_copies
from quarry.llm.repeats import remove_repeats

# Made-up texts: nulls, empty texts, ties, case and non-ASCII letters.
SCHEMA = "doc_id long, text string, kept string, _dropped string"


def rows(spark, texts):
    """Documents with extra columns whose names clash with those of the operators."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def sentence(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n)]


def test_equal_texts_keep_one(spark):
    docs = rows(spark, [None, "", "Ab É", "aB É", "ab é", "x", "x", "x"])
    got = {r.doc_id: (r.keep_id, r.group_size, r[3]) for r in text_copies(docs, keep="largest").collect()}
    assert got == {0: (1, 2, False), 1: (1, 2, True), 2: (3, 2, False), 3: (3, 2, True), 4: (4, 1, True),
                   5: (7, 3, False), 6: (7, 3, False), 7: (7, 3, True)}
    assert {r.doc_id for r in drop_copies(docs).collect()} == {0, 2, 4, 5}


def test_a_repeated_row_stays_once(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "A"), (3, "b"), (None, "c"), (None, "d")],
                                 "doc_id long, text string")
    assert sorted(map(tuple, drop_copies(docs).collect()), key=str) == [
        (1, "a"), (3, "b"), (None, "c"), (None, "d")]


def test_texts_sharing_a_hash_stay_apart(spark):
    docs = rows(spark, ["aa", "ab", "aa"])
    got = text_copies(docs, content_hash=lambda t: F.substring(t, 1, 1)).collect()
    assert {r.doc_id: r.keep_id for r in got} == {0: 0, 1: 1, 2: 0}


def similarity(a: list[str], b: list[str]) -> float:
    a, b = (Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in (a, b))
    return sum((a & b).values()) / sum((a | b).values())


def test_near_copies_match_brute_force(spark):
    texts = []
    for base in range(12):
        words = sentence(base, 150) * (1 + base % 3)
        for copy in range(8):
            draw, own = random.Random(100 * base + copy), list(words)
            for _ in range(copy * (1 + base % 3)):
                own[draw.randrange(len(own))] = "changed"
            texts.append(own)
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if root[a] != root[b] and similarity(texts[a], texts[b]) >= 0.8:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = rows(spark, [" ".join(t) for t in texts] + [None, "", "!!", "one two", "One, two"])
    got = {r.doc_id: r.class_id for r in near_copies(docs).collect()}
    n = len(texts)
    assert [got[i] for i in range(n)] == root
    assert [got[n + i] for i in range(5)] == [n, n + 1, n + 2, n + 3, n + 3]
    assert drop_near_copies(docs).count() == len(set(root)) + 4


def test_repeated_rows_are_one_document(spark):
    words = sentence(7, 60)
    near = " ".join([*words[:-1], "changed"])
    docs = rows(spark, [" ".join(words), near, "other words"])
    docs = docs.unionByName(docs).unionByName(docs.where("doc_id = 1"))
    got = sorted((r.doc_id, r.class_id, r.n_shingles) for r in near_copies(docs).collect())
    assert got == [(0, 0, 56)] * 2 + [(1, 0, 56)] * 3 + [(2, 2, 1)] * 2
    assert sorted(r.doc_id for r in drop_near_copies(docs).collect()) == [0, 2]


def test_a_task_with_two_words_in_all(spark):
    assert [tuple(r) for r in near_copies(rows(spark, ["two words"])).collect()] == [(0, 0, True, 1)]


def test_texts_stay_in_place_if_few_are_dropped(spark):
    words = sentence(3, 60)
    docs = rows(spark, [" ".join(words), " ".join([*words[:-1], "changed"]), "other words"])
    kept = drop_near_copies(docs)
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_near_copies_among_pages_of_one_template(spark):
    # Pages have a similarity of 0.75 to each other, and every fourth page 0.82 to the next.
    template, pages = sentence(1, 129), []
    for i in range(800):
        own = [f"own{i}x{j}" for j in range(21)]
        if i % 4 == 1:
            own[:7] = pages[-1][129:136]
        pages.append(template + own)
    assert similarity(pages[0], pages[1]) >= 0.8 > similarity(pages[1], pages[2])
    got = {r.doc_id: r.class_id for r in near_copies(rows(spark, [" ".join(p) for p in pages])).collect()}
    assert got == {i: i - (i % 4 == 1) for i in range(800)}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (None, 3)]
    got = components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {tuple(r) for r in got} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}
    assert len(got) == 43


def test_a_step_over_links_shuffles_them_twice_at_most(spark, monkeypatch):
    shuffles = []

    def counted(df, name):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return stored(df, name)

    monkeypatch.setattr("quarry.llm.components.stored", counted)
    links = spark.createDataFrame([(0, i) for i in range(1, 9)] * 2, "a long, b long")
    assert sorted(map(tuple, components(links, "a", "b").collect())) == [(i, 0) for i in range(9)]
    assert len(shuffles) == 4 and max(shuffles) <= 2


def test_repeated_passages_go_to_the_byte(spark):
    passage = " ".join(sentence(1, 60))
    texts = [passage, "é" + passage + "ü", None, "", "z" * 250, passage, passage[:99], "q" + passage[:100]]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = [True] * 100
            seen.add(data[at:at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[i] = (len(data), sum(gone), hashlib.sha256(kept).hexdigest())
    got = remove_repeats(rows(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in got} == expected


def test_only_shared_passages_are_stored(spark, monkeypatch):
    sizes = {}

    def counted(df, name):
        written = stored(df, name)
        sizes[name] = written.count()
        return written

    monkeypatch.setattr(repeats, "stored", counted)
    texts = [" ".join(sentence(seed, 200)) for seed in range(20)]
    assert all(r.n_removed == 0 for r in remove_repeats(rows(spark, texts)).collect())
    assert set(sizes.values()) == {0}


def test_empty_tables(spark):
    none = rows(spark, [])
    for operator in (text_copies, near_copies, remove_repeats):
        assert operator(none).count() == 0
