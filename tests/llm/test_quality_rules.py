"""Counts of the quality rules against plain loops, and the order of the cascade."""

from __future__ import annotations

import random
import re
from collections import Counter

from quarry.llm.quality_rules import apply_rules, measured, order_rules, quality_rules

SPACED = "abc def. ghi, jkl mno"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, words string")


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {run for run, n in Counter(runs).items() if n > 1}
    repeated = {i + k for i, run in enumerate(runs) if run in often for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_loops(spark):
    """Made-up texts over few words, so that runs and lines repeat."""
    draw = random.Random(3)
    units = ["a", "b", "é", "日本", "#x", "|", " ", "  ", "\n", "\t", "\r\n", "\x0b", " ", " ", "😀"]
    texts = ["".join(draw.choices(units, k=draw.randrange(120))) for _ in range(300)]
    texts += [None, "", " \n ", "a b c a b c", "a b", "x " * 200_000, "y" * 300_000]
    got = {r.doc_id: tuple(r)[1:] for r in measured(documents(spark, texts)).drop("text", "words").collect()}
    assert got == {i: counted(t) for i, t in enumerate(texts)}


def natural(draw, n):
    return " ".join("".join(draw.choices("abcdefghijklmnopqrst", k=draw.randrange(2, 9))) for _ in range(n))


def test_verdicts(spark):
    """Made-up texts, each with one kind of fault."""
    draw = random.Random(4)
    clean, text = natural(draw, 300), natural(draw, 60)
    names = "clean few_words repeated_phrases symbols capitals shouting stutter numbers null".replace("_", "-").split()
    texts = [clean, natural(draw, 49), text[:40] * 9, clean.replace(" ", " | "), clean.upper(),
             clean.replace(" ", "! "), " ".join(w + " " + w for w in clean.split()), clean + " 17" + " 4 8 15".join(
                 str(i) for i in range(900)), None]
    rows = quality_rules(documents(spark, texts)).collect()
    got = {names[r.doc_id]: r.rejected_by for r in rows}
    assert got == {"clean": None, "few-words": "few words", "repeated-phrases": "repeated phrases",
                   "symbols": "symbols", "capitals": "capitals", "shouting": "shouting", "stutter": "stutter",
                   "numbers": "words without letters", "null": "few words"}
    assert all(r.kept == (r.rejected_by is None) for r in rows)
    assert {names[r.doc_id] for r in rows if r.base_failed} == {"few-words", "repeated-phrases", "null"}


def test_telling_cheap_rules_come_first(spark):
    docs = documents(spark, [natural(random.Random(i), 400) for i in range(200)])
    slow = "aggregate(transform(words, w -> length(sha2(repeat(w, 50), 512))), 0, (a, b) -> a + b) > 0 AND doc_id % 2 = 0"
    rules = {"never": "n_words < 0", "slow": slow, "same": "doc_id % 2 = 0", "few": "doc_id = 1", "null": "doc_id > null"}
    ordered = order_rules(docs, rules)
    assert list(ordered)[0] == "same" and list(ordered)[1] == "few" and ordered == rules
    kept = [{r.doc_id for r in apply_rules(docs, order).collect() if r.kept} for order in (rules, ordered)]
    assert kept[0] == kept[1] == {i for i in range(3, 200, 2)}


def test_repeated_rows_and_no_rows(spark):
    docs = documents(spark, [SPACED])
    assert [r.kept for r in quality_rules(docs.unionByName(docs)).collect()] == [False, False]
    assert quality_rules(documents(spark, []).where("false")).collect() == []
