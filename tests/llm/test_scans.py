"""Decontamination, licences, personal data, languages, pieces, revisits and quality."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm.decontaminate import contamination
from quarry.llm.language import fit_languages, predict_languages
from quarry.llm.licences import licence_matches, notices
from quarry.llm.pieces import decode, encode, encoded_documents, load_pieces, model_path
from quarry.llm.private_data import personal_data, personal_data_report
from quarry.llm.quality import _split_words, fit_quality, score_quality, votes
from quarry.llm.revisits import canonical_url, resolve_revisits
from quarry.llm.textbytes import text_slices


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, item_id string")


def test_passages_of_test_items(spark):
    long = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(1, long), (1, long), (2, "Alpha beta"), (3, None), (4, "")],
                                  "item_id long, text string")
    docs = documents(spark, [f"x {long.upper()}! y", "one two three four five six seven eight nine x",
                             "(alpha, beta) alpha beta", None, "", "beta alpha"])
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in contamination(docs, items).collect()}
    assert got == {0: (14, 12, 1, True), 1: (10, 0, 0, False), 2: (4, 4, 1, True), 3: (0, 0, 0, False),
                   4: (0, 0, 0, False), 5: (2, 0, 0, False)}


def test_repeated_rows_of_a_document_match_once(spark):
    words = "one two three four five six seven eight nine ten".split()
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    half = " ".join(words[:5] + ["x"] * 5)
    docs = documents(spark, [" ".join(words), half])
    got = contamination(docs.unionByName(docs), items).collect()
    assert sorted((r.doc_id, r.n_hit, r.contaminated, r.n_near) for r in got) == [
        (0, 10, True, 1), (0, 10, True, 1), (1, 0, False, 0), (1, 0, False, 0)]


def test_passages_with_changed_rare_words_are_near(spark):
    words = "one two three four five six seven eight nine ten".split()
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    # The two rarest words of the item, "one" and "two", occur in no document.
    docs = documents(spark, [" ".join(["x", "y", *words[2:]]), " ".join(["x", "y", "z", *words[3:]]),
                             *[" ".join(words[4:])] * 3])
    got = {r.doc_id: (r.n_hit, r.n_near) for r in contamination(docs, items).collect()}
    assert got == {0: (0, 1), 1: (0, 0), 2: (0, 0), 3: (0, 0), 4: (0, 0)}


def test_matches_equal_a_comparison_of_all_windows(spark):
    draw = random.Random(3)
    texts = [draw.choices("abcde", k=n) for n in (1, 2, 3, 5, 8, 9, 10, 11, 14, 25, 40)]
    items = spark.createDataFrame([(f"i{i}", " ".join(t)) for i, t in enumerate(texts)], "item_id string, text string")
    bodies = [draw.choices("abcdef", k=n) for n in (0, 1, 2, 9, 30, 255, 256, 257, 700)]
    for i, t in enumerate(texts):  # whole passages, some with up to three changed words, across block borders too
        for changed in range(4):
            passage = list(t)
            for place in draw.sample(range(len(t)), min(changed, len(t))):
                passage[place] = "x"
            bodies.append(["z"] * (245 + i) + passage + ["z"] * 3)
    expected = {}
    for d, body in enumerate(bodies):
        hit, exact, near = set(), set(), set()
        for i, t in enumerate(texts):
            size = min(len(t), 10)
            for a in range(len(t) - size + 1):
                for b in range(len(body) - size + 1):
                    held = sum(x == y for x, y in zip(t[a:a + size], body[b:b + size]))
                    if held == size:
                        hit |= set(range(b, b + size))
                        exact.add(i)
                    if held >= min(size, 8):
                        near.add(i)
        expected[d] = (len(body), len(hit), len(exact), len(near))
    got = contamination(documents(spark, [" ".join(b) for b in bodies]), items).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.n_near) for r in got} == expected


def test_no_items_or_no_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_near for r in contamination(documents(spark, ["a b c"]), none).collect()] == [0]
    assert contamination(documents(spark, ["a"]).limit(0), none).collect() == []


def test_licence_notices(spark):
    docs = documents(spark, ["word " * 40 + "Released under the MIT License." + " more" * 30,
                             "licensed under the apache license version 2.0", None, "", "the MIT License"])
    got = {(r.doc_id, r.licence) for r in licence_matches(docs, notices(spark)).collect()}
    assert got == {(0, "MIT"), (1, "Apache-2.0")}


def test_texts_and_headers_of_licences(spark):
    texts = [(licence, text) for licence, text in notices(spark).collect() if len(text) > 150]
    found = licence_matches(documents(spark, [f"a b c {text} d e f" for _, text in texts]), notices(spark)).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(i, licence) for i, (licence, _) in enumerate(texts)}
    assert {"MIT", "ISC", "AGPL-3.0", "LGPL-2.1", "MPL-2.0", "BSD-2-Clause", "GPL-2.0"} <= {r.licence for r in found}


def test_short_notices_are_found_in_any_context(spark):
    draw = random.Random(5)
    words = [["".join(draw.choices("abcdefgh", k=6)) for _ in range(45)] for _ in range(300)]
    known = spark.createDataFrame([(str(i), " ".join(w[20:25])) for i, w in enumerate(words)],
                                  "licence string, text string")
    found = licence_matches(documents(spark, [" ".join(w) for w in words]), known).collect()
    assert all(r.licence == str(r.doc_id) for r in found) and len(found) >= 290


def test_personal_data(spark):
    # Made-up addresses and numbers; staff numbers have no known format but a telling context.
    known = [f"contact person{i}@example.com today" for i in range(20)]
    docs = documents(spark, [*known, "contact QX-77-1234 today", "version 12345678 of it", None, "",
                             "a@b.c_x@d.e 1.2.3.400 1.2.3.4, 4539 1488 0343 6467 +1 (202) 555-0143", "7" * 5000])
    found = {(r.doc, r.kind, r.value) for r in personal_data(docs).collect() if r.doc >= 20}
    assert found == {(20, "context", "QX-77-1234"), (24, "email", "a@b.c"), (24, "email", "_x@d.e"),
                     (24, "ip", "1.2.3.4"), (24, "card", "4539 1488 0343 6467"), (24, "phone", "+1 (202) 555-0143")}
    assert personal_data_report(docs).where("doc_id = 22 AND spans = ''").count() == 1


def test_personal_data_of_repeated_rows(spark):
    # Made-up addresses.
    docs = documents(spark, ["write to ann@example.com or bob@example.org", "nothing here"])
    once = personal_data_report(docs).collect()
    assert [r.n_email for r in sorted(once)] == [2, 0]
    assert sorted(personal_data_report(docs.unionByName(docs)).collect()) == sorted(once * 2)


def test_short_personal_values_in_a_trusted_context(spark):
    # Made-up addresses and staff numbers.
    docs = documents(spark, [*[f"contact person{i}@example.com today" for i in range(20)],
                             "contact A-771 today", "contact 4821 today", "page 12 of it"])
    found = {(r.doc, r.kind, r.value) for r in personal_data(docs).collect() if r.doc >= 20}
    assert found == {(20, "context", "A-771"), (21, "context", "4821")}


def test_languages_on_held_out_rows(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    net = fit_languages(docs, ~held_out)
    test = docs.where(held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    right = predict_languages(test, net).join(test, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95
    odd = predict_languages(documents(spark, [None, "", "12 !"]), net).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}


def test_pieces_round_trip(spark):
    pieces = load_pieces(model_path())
    texts = [None, "", " ", "  two  spaces ", "line\nline", "a▁b", "日本 🙂", "x" * 3000, "The the the"]
    coded = decode(encode(documents(spark, texts), pieces), pieces).orderBy("doc_id").collect()
    assert [r.decoded for r in coded] == texts
    assert coded[0].ids is None and coded[1].ids == []


def test_documents_are_encoded_and_decoded_in_one_pass(spark):
    coded = encoded_documents(documents(spark, ["Two words", None, "", "é\n\U0001f600"]))
    assert coded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    got = {r.doc_id: (r.ids, r.n_tokens, r.restored) for r in coded.collect()}
    assert got[1] == (None, 0, True) and got[2] == ([], 0, True)
    assert all(got[i][1] == len(got[i][0]) > 0 and got[i][2] for i in (0, 3))


def test_revisits_take_the_latest_earlier_response(spark):
    day = dt.datetime(2025, 3, 3, 12)
    hour = dt.timedelta(hours=1)
    rows = [(1, "http://A.example:80/p?b=1&a=2#f", day, 200, {"etag": "1", "server": "s"}, "one"),
            (2, "http://a.example/p?a=2&b=1", day + hour, 304, {"etag": 'W/1', "server": "t", "date": "d"}, None),
            (3, "http://a.example/p?a=2&b=1", day + 48 * hour, 200, {"etag": "2"}, "two"),
            (4, "http://a.example/p?a=2&b=1", day + 96 * hour, 304, {"etag": "1"}, None),
            (5, "http://a.example/p?a=2&b=1", day, 304, {}, None), (6, None, day, 304, None, None)]
    records = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, "
                                          "headers map<string,string>, body_id string")
    got = {r.record_id: (r.refers_to, r.outcome, r.body_id) for r in resolve_revisits(records).collect()}
    assert got == {2: (1, "resolved", "one"), 4: (3, "changed", None), 5: (None, "missing", None),
                   6: (None, "missing", None)}
    merged = resolve_revisits(records).where("record_id = 2").first().headers
    assert merged == {"etag": "W/1", "server": "s", "date": "d"}
    assert spark.range(1).select(canonical_url(F.lit("HTTP://X.org"))).first()[0] == "http://x.org/"


def test_quality_agrees_with_labels(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).where("quality IS NOT NULL")
    scored = score_quality(docs, fit_quality(docs)).join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_clean_texts_of_other_scripts_are_kept(spark, sf001):
    clean = ["भारत एक विशाल देश है। यहाँ अनेक भाषाएँ बोली जाती हैं और लोग मिलकर त्योहार मनाते हैं।",
             "தமிழ்நாட்டில் பல பழமையான கோயில்கள் உள்ளன. மக்கள் அங்கே ஆண்டுதோறும் திருவிழாக்களை மகிழ்ச்சியுடன் கொண்டாடுகிறார்கள்.",
             "今天天气很好，我们去公园散步。孩子们在草地上玩耍，老人们坐在树下聊天。中午我们吃了面条，下午去图书馆看书，晚上回家休息。",
             "วันนี้อากาศดีมาก เราไปเดินเล่นที่สวน เด็กๆเล่นกันบนสนามหญ้า ผู้ใหญ่นั่งคุยกันใต้ต้นไม้ ตอนเที่ยงเรากินก๋วยเตี๋ยว ตอนบ่ายไปห้องสมุด ตอนเย็นกลับบ้าน แล้วพักผ่อน"]
    cast = [votes(*_split_words(part)) for part in text_slices(pa.array(clean))]
    assert (cast[0] != 0).all()
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    own = documents(spark, clean).select((-1 - F.col("doc_id")).alias("doc_id"), "text")
    assert score_quality(own, fit_quality(docs.unionByName(own))).where("kept").count() == len(clean)


@pytest.mark.parametrize("text", [None, "", "..."])
def test_texts_without_words_score_zero(spark, text):
    docs = documents(spark, [text])
    assert score_quality(docs, fit_quality(docs)).first().score == 0
