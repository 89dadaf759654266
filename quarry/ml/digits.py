"""Digit images: pairing pixels with labels, class indexes, splits and decision trees.

Pixels and labels are separate tables paired by an explicit position column (never by
physical row order). Class indexes follow falling label frequency, ties by the label as
text, as ``StringIndexer`` orders them; predictions are mapped back to labels. The split
is a hash of the position and the seed, so it does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import number_rows

SPLIT_SEED = 42
TRAIN_SHARE = 0.7
TREE_SEED = 42


def pixel_columns(pixels: DataFrame) -> list[str]:
    cols = [c for c in pixels.columns if c.startswith("pixel_")]
    return sorted(cols, key=lambda c: int(c.split("_")[1]))


def pixel_summary(pixels: DataFrame) -> DataFrame:
    """row_pos, the number of null pixels and the sum of the others."""
    arr = F.array(*[F.col(c) for c in pixel_columns(pixels)])
    return pixels.select(
        "row_pos",
        F.size(F.filter(arr, lambda x: x.isNull())).cast("int").alias("n_null_pixels"),
        F.aggregate(arr, F.lit(0).cast("bigint"),
                    lambda acc, x: acc + F.coalesce(x, F.lit(0)).cast("bigint"))
        .alias("pixel_sum"))


def pair_by_position(pixels: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join on row_pos."""
    return pixels.join(labels.select("row_pos", "label"), "row_pos", "inner")


def labelled_images(pixels: DataFrame, labels: DataFrame) -> DataFrame:
    """Paired images with a label and no null pixel."""
    cols = pixel_columns(pixels)
    complete = F.size(F.filter(F.array(*[F.col(c) for c in cols]), lambda x: x.isNull())) == 0
    return pair_by_position(pixels, labels).where(F.col("label").isNotNull() & complete)


def split_side(position: str = "row_pos", seed: int = SPLIT_SEED,
               train_share: float = TRAIN_SHARE):
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(position)), F.lit(10000))
    return F.when(bucket < int(round(train_share * 10000)), "train").otherwise("test")


def label_index(labels: DataFrame) -> DataFrame:
    """(label, label_index, n) over non-null labels; index 0 is the most frequent."""
    counts = (labels.where(F.col("label").isNotNull())
              .groupBy("label").agg(F.count(F.lit(1)).alias("n")))
    ranked = number_rows(counts, [F.col("n").desc(), F.col("label").cast("string").asc()],
                         "label_index", 0)
    return ranked.select("label", F.col("label_index").cast("int").alias("label_index"), "n")


def features(images: DataFrame) -> DataFrame:
    assembler = VectorAssembler(inputCols=pixel_columns(images), outputCol="features")
    return assembler.transform(images).select("row_pos", "label", "features")


def index_labels(labels: DataFrame) -> StringIndexerModel:
    """Label indexer in the order of ``label_index`` over the whole label table.

    Only the distinct class labels reach the driver (ten for digits), never the rows.
    """
    ordered = label_index(labels).orderBy("label_index").select("label").collect()
    return StringIndexerModel.from_labels([str(r["label"]) for r in ordered],
                                          inputCol="label_text", outputCol="label_index")


def fit_tree(train: DataFrame, indexer: StringIndexerModel,
             max_depth: int = 5) -> PipelineModel | None:
    """Label index, depth-limited Gini tree with 32 bins, and the index-to-label map.

    Returns None when there is no training row to fit on.
    """
    if train.isEmpty():
        return None
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label_index",
                                  maxDepth=max_depth, impurity="gini", maxBins=32,
                                  seed=TREE_SEED)
    back = IndexToString(inputCol="prediction", outputCol="predicted_label",
                         labels=indexer.labels)
    indexed = indexer.transform(train.withColumn("label_text", F.col("label").cast("string")))
    return PipelineModel(stages=[indexer, tree.fit(indexed), back])


def predict(model: PipelineModel | None, images: DataFrame) -> DataFrame:
    if model is None:
        return images.select("row_pos", "label", F.lit(None).cast("int").alias("prediction"))
    scored = model.transform(images.withColumn("label_text", F.col("label").cast("string")))
    return scored.select("row_pos", "label",
                         F.col("predicted_label").cast("int").alias("prediction"))


def classify(model: PipelineModel | None, pixels: DataFrame, labels: DataFrame) -> DataFrame:
    """row_pos, label and prediction of every image; an image with a null pixel gets no prediction."""
    images = pixels.select("row_pos").join(labels.select("row_pos", "label"), "row_pos", "left")
    if model is None:
        return images.withColumn("prediction", F.lit(None).cast("int"))
    assembler = VectorAssembler(inputCols=pixel_columns(pixels), outputCol="features", handleInvalid="skip")
    # The first stage indexes known labels, which new images lack.
    scored = PipelineModel(stages=model.stages[1:]).transform(assembler.transform(pixels))
    predicted = scored.select("row_pos", F.col("predicted_label").cast("int").alias("prediction"))
    return images.join(predicted, "row_pos", "left")


def weighted_precision(predictions: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """Precision per true class weighted by its share; a class never predicted scores 0."""
    by_label = predictions.groupBy(F.col(label).alias("c")).agg(
        F.count(F.lit(1)).alias("n_c"),
        F.count_if(F.col(prediction) == F.col(label)).alias("tp"))
    by_prediction = predictions.groupBy(F.col(prediction).alias("c")).agg(
        F.count(F.lit(1)).alias("predicted"))
    per_class = by_label.join(by_prediction, "c", "left")
    precision = F.coalesce(F.col("tp") / F.col("predicted"), F.lit(0.0))
    return per_class.agg(
        (F.sum(precision * F.col("n_c")) / F.sum("n_c")).alias("weighted_precision"),
        F.sum("n_c").cast("bigint").alias("n"))


def fold_of(folds: int, seed: int) -> Column:
    """Validation fold of an image, from its position and the seed alone."""
    return F.pmod(F.xxhash64(F.lit(seed), "row_pos"), F.lit(folds)).cast("int")


def tune_depth(train: DataFrame, indexer: StringIndexerModel,
               depths: Sequence[int] = (5, 10, 15), folds: int = 3,
               parallelism: int = 3, seed: int = TREE_SEED):
    """Cross-validate tree depth by weighted precision; the best is refit on all rows.

    Folds do not depend on how the rows are partitioned. Returns (None, None) when there is
    no training row.
    """
    if train.isEmpty():
        return None, None
    # Every fit reads these rows, so the wide join behind them runs once.
    indexed = (indexer.transform(train.withColumn("label_text", F.col("label").cast("string")))
               .withColumn("fold", fold_of(folds, seed)).persist())
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label_index",
                                  impurity="gini", maxBins=32, seed=seed)
    grid = ParamGridBuilder().addGrid(tree.maxDepth, list(depths)).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label_index",
                                                  predictionCol="prediction",
                                                  metricName="weightedPrecision")
    cv = CrossValidator(estimator=tree, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, foldCol="fold", seed=seed, parallelism=parallelism)
    cv_model = cv.fit(indexed)
    indexed.unpersist()
    back = IndexToString(inputCol="prediction", outputCol="predicted_label",
                         labels=indexer.labels)
    return cv_model, PipelineModel(stages=[indexer, cv_model.bestModel, back])


def best_params(cv_model) -> list[tuple[str, str]]:
    """The winning tree's depth, impurity and bins as (name, text) pairs."""
    best = cv_model.bestModel
    return [("max_depth", str(best.getOrDefault("maxDepth"))),
            ("impurity", str(best.getOrDefault("impurity"))),
            ("max_bins", str(best.getOrDefault("maxBins")))]
