"""Digit-image jobs: pairing, label counts and indexes, split, tree fit and depth tuning."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml import digits as dg
from quarry.operators.relational import null_counts_long
from quarry.session import checkpoint_root, table
from quarry.sources.tables import exists


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, tables_dir, "digit_pixels"), table(spark, tables_dir, "digit_labels")


def _sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    images = dg.labelled_images(*_tables(spark, tables_dir))
    return dg.features(images).withColumn("split", dg.split_side())


def digits_join_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    pixels, labels = _tables(spark, tables_dir)
    return dg.pixel_summary(pixels).join(labels.select("row_pos", "label"), "row_pos") \
        .select("row_pos", "label", "n_null_pixels", "pixel_sum")


def digit_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.label_index(table(spark, tables_dir, "digit_labels"))


def digit_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    images = dg.labelled_images(*_tables(spark, tables_dir))
    return images.select("row_pos", dg.split_side().alias("split"))


def fit_digit_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    sides = _sides(spark, tables_dir)
    indexer = dg.index_labels(table(spark, tables_dir, "digit_labels"))
    model = dg.fit_tree(sides.where(F.col("split") == "train"), indexer, max_depth=5)
    return dg.predict(model, sides.where(F.col("split") == "test"))


def tree_path(pixels: DataFrame, labels: DataFrame) -> str:
    """Where the tree tuned on exactly these images is saved, under the session's checkpoint folder."""
    parts = [df.agg(F.count("*"), F.sum(F.xxhash64(F.array(*[F.col(c).cast("long") for c in df.columns]))
                                        .cast("decimal(38,0)"))).first() for df in (pixels, labels)]
    name = "_".join(str(value or 0) for part in parts for value in part)
    return f"{checkpoint_root(pixels.sparkSession)}/quarry/digit_trees/{name}"


def tune_tree_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    sides = _sides(spark, tables_dir)
    indexer = dg.index_labels(table(spark, tables_dir, "digit_labels"))
    cv_model, best = dg.tune_depth(sides.where(F.col("split") == "train"), indexer)
    if best is None:
        return spark.createDataFrame([], "param STRING, value STRING")
    best.write().overwrite().save(tree_path(*_tables(spark, tables_dir)))
    scored = dg.predict(best, sides.where(F.col("split") == "test"))
    precision = dg.weighted_precision(scored).first()["weighted_precision"]
    rows = dg.best_params(cv_model) + [("test_weighted_precision", repr(float(precision or 0.0)))]
    return spark.createDataFrame(rows, "param STRING, value STRING")


def score_digit_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every image classified by the saved tuned tree, which is tuned first if there is none yet.

    Without a single complete labelled image there is no tree, and no image gets a prediction.
    """
    pixels, labels = _tables(spark, tables_dir)
    path = tree_path(pixels, labels)
    if not exists(spark, f"{path}/metadata/_SUCCESS"):
        tune_tree_classifier(spark, tables_dir)
    model = PipelineModel.load(path) if exists(spark, path) else None
    return dg.classify(model, pixels, labels)


def digit_weighted_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = table(spark, tables_dir, "digit_labels").where(F.col("label").isNotNull())
    shifted = F.when(F.col("row_pos") % 4 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    predicted = labels.select("label", F.when(shifted == 9, 0).otherwise(shifted).alias("prediction"))
    return dg.weighted_precision(predicted)


def digit_pixel_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    pixels = table(spark, tables_dir, "digit_pixels")
    return null_counts_long(pixels, dg.pixel_columns(pixels)).where(F.col("n_null") > 0)


def digit_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "digit_labels").groupBy("label").agg(
        F.count(F.lit(1)).alias("n"))


DIGITS_JOIN_BY_POSITION_SQL = """
SELECT p.row_pos, l.label,
       CAST(len(list_filter(v, lambda x: x IS NULL)) AS INT) AS n_null_pixels,
       CAST(coalesce(list_sum(list_filter(v, lambda x: x IS NOT NULL)), 0) AS BIGINT) AS pixel_sum
FROM (SELECT row_pos, list_value(*COLUMNS('pixel_.*')) AS v FROM digit_pixels) p
JOIN digit_labels l USING (row_pos)
"""

DIGIT_LABEL_INDEX_SQL = """
SELECT label, CAST(row_number() OVER (ORDER BY n DESC, CAST(label AS VARCHAR)) - 1 AS INT) AS label_index, n
FROM (SELECT label, CAST(count(*) AS BIGINT) AS n FROM digit_labels WHERE label IS NOT NULL GROUP BY label)
"""

DIGIT_LABEL_COUNTS_SQL = """
SELECT label, CAST(count(*) AS BIGINT) AS n FROM digit_labels GROUP BY label
"""

DIGIT_WEIGHTED_PRECISION_SQL = """
WITH p AS (
  SELECT label, CASE WHEN s = 9 THEN 0 ELSE s END AS prediction FROM (
    SELECT label, CASE WHEN row_pos % 4 = 0 THEN (label + 1) % 10 ELSE label END AS s
    FROM digit_labels WHERE label IS NOT NULL)),
c AS (
  SELECT l.c, l.n_c, l.tp, coalesce(q.predicted, 0) AS predicted FROM
    (SELECT label AS c, count(*) AS n_c, count(*) FILTER (WHERE prediction = label) AS tp
     FROM p GROUP BY label) l
    LEFT JOIN (SELECT prediction AS c, count(*) AS predicted FROM p GROUP BY prediction) q USING (c))
SELECT sum(CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END * n_c) / sum(n_c) AS weighted_precision,
       CAST(sum(n_c) AS BIGINT) AS n
FROM c
"""

DIGIT_PIXEL_NULL_PROFILE_SQL = """
SELECT 'pixel_' || CAST(i AS VARCHAR) AS "column", CAST(count(*) AS BIGINT) AS n_null
FROM (SELECT unnest(generate_series(1, 784)) AS i, unnest(list_value(*COLUMNS('pixel_.*'))) AS v
      FROM digit_pixels)
WHERE v IS NULL GROUP BY i
"""
