"""Review parsing against Python's csv module, vocabulary laws and the saved classifier."""

from __future__ import annotations

import csv
import datetime as dt

from pyspark.sql import functions as F

from quarry.ml import reviews as rv
from quarry.plans import reviews


def _python_record(line: str):
    fields = next(csv.reader([line], quotechar='"', doublequote=True)) if line else []
    fields = (fields + [None] * 9)[:9]
    fields = [f if f not in ("", None) else None for f in fields]
    ts = fields[2]
    try:
        ts = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S") if ts and len(ts) == 19 else None
    except ValueError:
        ts = None
    try:
        label = float(fields[5]) if fields[5] is not None else None
    except ValueError:
        label = None
    return fields[0], fields[1], ts, fields[3], fields[4], label, fields[6], fields[7], fields[8]


def test_parse_matches_python_csv(spark, sf001):
    lines = reviews.table(spark, sf001, "review_lines")
    got = {r.line_no: tuple(r)[1:] for r in reviews.review_parse_typed(spark, sf001).collect()}
    source = {r.line_no: r.line for r in lines.collect()}
    assert set(got) == {n for n, line in source.items() if line != ""}
    mismatches = [n for n in got if got[n] != _python_record(source[n])]
    assert not mismatches, [(source[n], got[n]) for n in mismatches[:3]]


def test_null_profile_after_fill(spark, sf001):
    profile = {r.stage: r for r in reviews.review_null_profile(spark, sf001).collect()}
    assert profile["filled"].timestamp == profile["filled"].label == profile["filled"].reviews == 0
    assert profile["parsed"].timestamp > 0


def test_word_rows_and_vocabulary(spark, sf001):
    words = reviews.review_word_rows(spark, sf001)
    vocab = reviews.review_vocabulary(spark, sf001).collect()
    assert sorted(r.word_index for r in vocab) == list(range(len(vocab)))
    assert sum(r.n for r in vocab) == words.count()
    ranked = sorted(vocab, key=lambda r: (-r.n, r.word))
    assert [r.word for r in ranked] == [r.word for r in sorted(vocab, key=lambda r: r.word_index)]
    capped = reviews.rv.capped_vocabulary(words, 25).collect()
    assert sorted((r.word, r.word_index) for r in capped) == \
        sorted((r.word, r.word_index) for r in vocab if r.word_index < 25)
    assert words.where(F.col("word") != F.lower("word")).count() == 0


def test_split_is_deterministic(spark, sf001):
    first = {r.review_id: r.split for r in reviews.review_split(spark, sf001).collect()}
    again = reviews.review_split(spark, sf001).repartition(7).collect()
    assert first == {r.review_id: r.split for r in again}


def test_words_split_rules(spark):
    # Made-up review texts.
    records = spark.createDataFrame(
        [(1, "A  b\tC,\x0bd\re\n", ), (2, "", )], "line_no BIGINT, reviews STRING")
    got = [(r.line_no, r.token_pos, r.word) for r in rv.words(records).collect()]
    assert got == [(1, 0, "a"), (1, 1, "b"), (1, 2, "c,"), (1, 3, "d"), (1, 4, "e")]


def test_model_round_trip_and_stream_equal_batch(spark, sf001, tmp_path):
    trip = reviews.text_model_roundtrip(spark, sf001)
    assert trip.where(~F.col("before").eqNullSafe(F.col("after"))).count() == 0
    batch = reviews.score_text_batch(spark, sf001)
    stream = reviews.score_text_stream(spark, sf001)
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, stream.collect()))
    accuracy = {r.split: r for r in reviews.text_classifier_accuracy(spark, sf001).collect()}
    assert accuracy["train"].n_rows + accuracy["test"].n_rows == \
        reviews.review_word_rows(spark, sf001).count()


def test_learns_a_separable_signal(spark):
    # Made-up reviews: "good" always positive, "bad" always negative.
    rows = [(i, f"R{i}", dt.datetime(2025, 3, 1), float(i % 2), "good day" if i % 2 else "bad day")
            for i in range(400)]
    records = spark.createDataFrame(rows, "line_no BIGINT, review_id STRING, timestamp TIMESTAMP, "
                                          "label DOUBLE, reviews STRING")
    model = rv.fit_classifier(records, max_iter=50)
    scored = rv.score(model, records).where(F.col("word") != "day")
    assert scored.where(F.col("prediction") != F.col("label")).count() == 0
    unseen = spark.createDataFrame([(1, "X", dt.datetime(2025, 3, 1), 0.0, "never seen")],
                                   records.schema)
    assert rv.score(model, unseen).count() == 2


def test_imputing_without_any_timestamp(spark):
    lines = spark.createDataFrame([(1, "R1,P,,x,5,1.0,fine,,"), (2, "R2,P,junk,x,5,1.0,fine,,")], "line_no long, line string")
    rows = reviews.impute_timestamps(rv.parse_records(lines)).collect()
    assert sorted(map(tuple, rows)) == [(1, None), (2, None)]


def test_whole_reviews_are_judged_by_known_words(spark, sf001):
    # Made-up reviews: the label is whether "good" and "day" come together.
    texts = ["good day", "good night", "bad day", "bad night"]
    rows = [(i, f"R{i}", dt.datetime(2025, 3, 1), float(i % 4 == 0), texts[i % 4]) for i in range(400)]
    records = spark.createDataFrame(rows, "line_no BIGINT, review_id STRING, timestamp TIMESTAMP, "
                                          "label DOUBLE, reviews STRING")
    model = rv.fit_record_classifier(records, penalty=0.0)
    unseen = records.withColumn("reviews", F.concat(F.lit("Never "), F.upper("reviews"), F.lit(" seen")))
    assert rv.score_records(model, records.unionByName(unseen)).where("prediction != label").count() == 0

    test = reviews.train_review_classifier(spark, sf001)
    n, right, positive = test.agg(F.count("*"), rv.accuracy(test), F.avg("label")).first()
    assert n > 300 and right > max(positive, 1 - positive) + 0.1


def test_scorers_load_the_model_that_training_saved(spark, sf001):
    lines = reviews.table(spark, sf001, "review_lines")
    trained = reviews.train_text_classifier(spark, sf001).select("line_no", "token_pos", "prediction").collect()
    scored = {(r.line_no, r.token_pos): r.prediction for r in reviews.score_text_batch(spark, sf001).collect()}
    assert all(scored[r.line_no, r.token_pos] == r.prediction for r in trained)
    # Another table has another model.
    assert reviews.model_root(lines) != reviews.model_root(lines.where("line_no > 3"))


def test_product_trend_from_headerless_csv(spark, sf001, tmp_path):
    lines = reviews.table(spark, sf001, "review_lines")
    lines.select("line").write.text(str(tmp_path / "csv"))
    weeks = {}
    for r in {tuple(r)[1:] for r in reviews.review_parse_typed(spark, sf001).collect()}:
        if r[1] is not None and r[2] is not None and r[5] in (0.0, 1.0):
            monday = r[2].date() - dt.timedelta(days=r[2].weekday())
            weeks.setdefault(r[1], {}).setdefault(monday, []).append(r[5])
    want = []
    for product, by_week in weeks.items():
        before = None
        for monday in sorted(by_week):
            share = sum(by_week[monday]) / len(by_week[monday])
            want.append((product, monday, len(by_week[monday]), share, before))
            before = share
    got = reviews.product_trend_job(spark, str(tmp_path / "csv")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_stored_lines_are_dealt_over_tasks(spark, sf0001, monkeypatch):
    """A stored file is often a single partition; learning and scoring must not be one task's work."""
    monkeypatch.setattr(reviews, "LINES_PER_TASK", 20)
    lines = reviews.table(spark, sf0001, "review_lines")
    assert reviews.spread_lines(lines).rdd.getNumPartitions() == -(-lines.count() // 20) > lines.rdd.getNumPartitions()


def test_scoring_batches_do_not_grow_in_number_with_the_reviews(spark, sf0001, monkeypatch):
    monkeypatch.setattr(reviews, "LINES_PER_TASK", 20)
    shares = reviews.review_stream_scores_per_batch(spark, sf0001).collect()
    assert sorted(r.batch_id for r in shares) == list(range(reviews.STREAM_STEPS))
    assert sum(r.n_words for r in shares) == reviews.review_word_rows(spark, sf0001).count()


def test_lines_are_parsed_once_and_after_they_are_dealt(spark, sf0001):
    """Few tasks may hold a stored table, so parsing must not move before its repartition."""
    lines = reviews.spread_lines(reviews.table(spark, sf0001, "review_lines"))
    plan = rv.cleaned_records(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") == 1 and "from_csv" not in plan.partition("Repartition")[2]
