"""Digit jobs: DuckDB statements, metric brute force and a separable tree fixture."""

from __future__ import annotations

import pytest
from comparing import assert_same_rows
from pyspark.sql import functions as F

from quarry.ml import digits as dg
from quarry.plans import digits


@pytest.mark.parametrize("name, sql", [
    ("digits_join_by_position", digits.DIGITS_JOIN_BY_POSITION_SQL),
    ("digit_label_index", digits.DIGIT_LABEL_INDEX_SQL),
    ("digit_weighted_precision", digits.DIGIT_WEIGHTED_PRECISION_SQL),
    ("digit_pixel_null_profile", digits.DIGIT_PIXEL_NULL_PROFILE_SQL),
    ("digit_label_counts", digits.DIGIT_LABEL_COUNTS_SQL),
])
def test_matches_duckdb(spark, sf001, name, sql):
    assert_same_rows(getattr(digits, name)(spark, sf001), sql, sf001)


def test_weighted_precision_brute_force(spark):
    # Made-up predictions: class 2 is never predicted.
    pairs = [(0, 0), (0, 1), (1, 1), (1, 1), (2, 0), (2, 1), (0, 0)]
    df = spark.createDataFrame(pairs, "label INT, prediction INT")
    got = dg.weighted_precision(df).first()
    n = len(pairs)
    total = 0.0
    for c in {label for label, _ in pairs}:
        predicted = [p for p in pairs if p[1] == c]
        tp = sum(1 for label, p in pairs if label == p == c)
        share = sum(1 for label, _ in pairs if label == c) / n
        total += (tp / len(predicted) if predicted else 0.0) * share
    assert got.n == n and abs(got.weighted_precision - total) < 1e-12


def test_split_depends_only_on_position(spark, sf001):
    a = {r.row_pos: r.split for r in digits.digit_train_test_split(spark, sf001).collect()}
    b = digits.digit_train_test_split(spark, sf001).repartition(5).collect()
    assert a == {r.row_pos: r.split for r in b}


def test_tree_separates_and_maps_back_to_labels(spark):
    # Made-up images: the class is written in pixel_1; labels 7 and 3 with 7 more frequent.
    rows = [(i, 7 if i % 3 else 3) for i in range(300)]
    pixels = spark.createDataFrame([(i, lab * 10, 0) for i, lab in rows],
                                   "row_pos BIGINT, pixel_1 INT, pixel_2 INT")
    labels = spark.createDataFrame(rows, "row_pos BIGINT, label INT")
    images = dg.features(dg.labelled_images(pixels, labels))
    model = dg.fit_tree(images, dg.index_labels(labels), max_depth=3)
    predicted = dg.predict(model, images)
    assert predicted.where(F.col("prediction") != F.col("label")).count() == 0
    index = {r.label: r.label_index for r in dg.label_index(labels).collect()}
    assert index == {7: 0, 3: 1}


def test_fit_without_training_rows_predicts_null(spark):
    # Made-up single-image tables with no training row left after the split.
    pixels = spark.createDataFrame([(0, 5, 1)], "row_pos BIGINT, pixel_1 INT, pixel_2 INT")
    labels = spark.createDataFrame([(0, 4)], "row_pos BIGINT, label INT")
    images = dg.features(dg.labelled_images(pixels, labels))
    model = dg.fit_tree(images.limit(0), dg.index_labels(labels))
    assert model is None
    assert [r.prediction for r in dg.predict(model, images).collect()] == [None]


def test_tuning_repeats_whatever_the_partitions(spark):
    # Made-up images: pixel_1 decides the class, but for every seventh image.
    rows = [(i, i * 37 % 100, int(i * 37 % 100 > 50) ^ int(i % 7 == 0)) for i in range(300)]
    images = dg.features(spark.createDataFrame(
        [(i, label, x, i % 5) for i, x, label in rows],
        "row_pos BIGINT, label INT, pixel_1 INT, pixel_2 INT"))
    indexer = dg.index_labels(images.select("row_pos", "label"))
    runs = [dg.tune_depth(images.repartition(n), indexer, depths=(1, 4))[0] for n in (1, 5)]
    assert runs[0].avgMetrics == pytest.approx(runs[1].avgMetrics)
    assert dict(dg.best_params(runs[0])) == dict(dg.best_params(runs[1]))
    assert dict(dg.best_params(runs[0]))["impurity"] == "gini"


def test_every_image_is_scored_by_the_saved_tree(spark, sf001):
    pixels, labels = digits._tables(spark, sf001)
    rows = digits.score_digit_images(spark, sf001).collect()
    assert sorted(r.row_pos for r in rows) == sorted(r.row_pos for r in pixels.select("row_pos").collect())
    judged = [r for r in rows if r.label is not None and r.prediction is not None]
    assert sum(r.label == r.prediction for r in judged) > len(judged) / 2
    # The saved tree gives the same answers without any label, and none where a pixel is missing.
    model = digits.PipelineModel.load(digits.tree_path(pixels, labels))
    cut = pixels.withColumn("pixel_9", F.when(F.col("row_pos") != 3, F.col("pixel_9")))
    again = {r.row_pos: r for r in digits.dg.classify(model, cut, labels.where("false")).collect()}
    assert again[3].prediction is None and all(r.label is None for r in again.values())
    assert all(again[r.row_pos].prediction == r.prediction for r in rows if r.row_pos != 3)
