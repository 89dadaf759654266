"""Review records: parsing headerless CSV lines, cleaning, words, vocabulary and the model.

A review line holds nine CSV fields named random1, random2, timestamp, random4, random5,
label, reviews, random8, random9. Fields are parsed by position with Spark's CSV parser
(a quoted field runs to the next lone quote, doubled quotes are one quote); empty and
missing fields are null, extra ones are ignored. The timestamp is ``yyyy-MM-dd HH:mm:ss``
in UTC and the label a number; unreadable values become null.

Two classifiers are built on the words (text lower-cased and split on space, tab, LF, VT, FF and
CR). One labels single words, by one-hot word index (unseen words all zeros) and the
record's epoch seconds. The other labels whole records, by which words they hold and the same
time. Both keep their vocabulary as a table: words get their index by a keyed join, feature
vectors are built in tasks, and only the logistic regression's weights reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.timefmt import epoch_seconds
from quarry.operators.relational import number_rows, with_computed
from quarry.session import scratch_path, stored

REVIEW_FIELDS = ["random1", "random2", "timestamp", "random4", "random5", "label", "reviews",
                 "random8", "random9"]
RAW_SCHEMA = ", ".join(f"{name} STRING" for name in REVIEW_FIELDS)
TYPED_SCHEMA = RAW_SCHEMA.replace("timestamp STRING", "timestamp TIMESTAMP").replace("label STRING", "label DOUBLE")
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
REVIEW_TIMESTAMP_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
FILLS = {"timestamp": "1970-01-01 00:00:00", "label": 0.0, "reviews": ""}

# Words of a cleaned record: lower-cased text split on space, tab, LF, VT, FF and CR.
WORDS_STATEMENT = r"""
SELECT __THIS__.*, token_pos, word
FROM __THIS__
LATERAL VIEW posexplode(
  filter(split(lower(reviews), '[ \\t\\n\\x0B\\f\\r]'), piece -> piece != '')) tokens
  AS token_pos, word
"""


def review_timestamp(text: Column) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` UTC text as an instant; anything else gives null."""
    return F.when(text.rlike(REVIEW_TIMESTAMP_FORM),
                  F.concat(text, F.lit("Z")).try_cast("timestamp"))


def parse_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One typed record per non-empty line, keeping every other input column."""
    keep = [c for c in lines.columns if c != line_col]
    fields = F.from_csv(F.col(line_col), RAW_SCHEMA, CSV_OPTIONS)
    parsed = with_computed(lines.where(F.col(line_col) != ""), {"_r": fields})
    typed = []
    for name in REVIEW_FIELDS:
        value = F.nullif(F.col(f"_r.{name}"), F.lit(""))
        if name == "timestamp":
            value = review_timestamp(value)
        elif name == "label":
            value = value.try_cast("double")
        typed.append(value.alias(name))
    return parsed.select(*keep, *typed)


def drop_all_null(records: DataFrame) -> DataFrame:
    return records.na.drop(how="all", subset=REVIEW_FIELDS)


def fill_constants(records: DataFrame) -> DataFrame:
    """Null timestamp becomes the epoch, null label 0.0, null text ''."""
    return records.withColumns({
        "timestamp": F.coalesce("timestamp", F.lit(FILLS["timestamp"] + "Z").cast("timestamp")),
        "label": F.coalesce("label", F.lit(FILLS["label"])),
        "reviews": F.coalesce("reviews", F.lit(FILLS["reviews"])),
    })


def cleaned_records(lines: DataFrame) -> DataFrame:
    """Parsed, all-null records dropped, filled; ``review_id`` is the first field."""
    filled = fill_constants(drop_all_null(parse_records(lines)))
    return filled.select("line_no", F.col("random1").alias("review_id"), "timestamp", "label",
                         "reviews")


def model_input(records: DataFrame) -> DataFrame:
    """Cleaned records with the epoch-seconds feature the model reads."""
    return records.withColumn("epoch_seconds", epoch_seconds("timestamp").cast("double"))


def words(records: DataFrame) -> DataFrame:
    """One row per word of each record's text, with its 0-based ``token_pos``."""
    return SQLTransformer(statement=WORDS_STATEMENT).transform(records)


def split_side(review_id: Column, seed: int, train_share: float) -> Column:
    """'train' or 'test' from a hash of the review key and the seed alone."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), review_id), F.lit(10000))
    return F.when(bucket < int(round(train_share * 10000)), "train").otherwise("test")


def vocabulary(word_rows: DataFrame) -> DataFrame:
    """(word, word_index, n): words by falling count, ties by word, indexed from 0."""
    counts = word_rows.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return number_rows(counts, [F.col("n").desc(), F.col("word").asc()], "word_index", 0) \
        .select("word", "word_index", "n")


def capped_vocabulary(word_rows: DataFrame, max_words: int) -> DataFrame:
    """The ``max_words`` most frequent words with their index; a top-k, then a bounded rank."""
    counts = word_rows.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(max_words)
    rank = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select("word", (F.row_number().over(rank) - 1).cast("bigint").alias("word_index"),
                      "n")


@dataclass(frozen=True)
class ReviewModel:
    """A vocabulary table (word, word_index), its size, and the fitted stages behind it."""

    vocabulary: DataFrame
    size: int
    stages: PipelineModel


def _stored_vocabulary(word_rows: DataFrame) -> tuple[DataFrame, int]:
    path = scratch_path(word_rows.sparkSession, "review_vocabulary")
    vocabulary(word_rows).select("word", "word_index").write.parquet(path)
    stored = word_rows.sparkSession.read.parquet(path)
    return stored, stored.count()


def _indexed_words(records: DataFrame, vocab: DataFrame, size: int) -> DataFrame:
    """Word rows with their index; words outside the vocabulary share the index behind it."""
    return words(model_input(records)).join(vocab, "word", "left").withColumn(
        "word_index", F.coalesce("word_index", F.lit(size)).cast("double"))


def fit_classifier(train_records: DataFrame, max_iter: int = 100) -> ReviewModel:
    """Fit the classifier of single words; its vocabulary is that of ``train_records``."""
    vocab, size = _stored_vocabulary(words(train_records))
    stages = Pipeline(stages=[
        # "keep" adds a category for the index behind the vocabulary, and dropLast takes its slot away.
        OneHotEncoder(inputCols=["word_index"], outputCols=["word_vector"], handleInvalid="keep", dropLast=True),
        VectorAssembler(inputCols=["word_vector", "epoch_seconds"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.0),
    ])
    return ReviewModel(vocab, size, stages.fit(_indexed_words(train_records, vocab, size)))


def score(model: ReviewModel, records: DataFrame) -> DataFrame:
    """Per word: line_no, token_pos, word, label and the model's prediction."""
    return model.stages.transform(_indexed_words(records, model.vocabulary, model.size))


def _sparse(size: int, indexes: list[int]):
    return Vectors.sparse(size, sorted(indexes), [1.0] * len(indexes))


def _record_vectors(records: DataFrame, vocab: DataFrame, size: int) -> DataFrame:
    """Records with a sparse vector of the known words they hold."""
    held = (words(records.select("line_no", "reviews")).select("line_no", "word").join(vocab, "word")
            .groupBy("line_no").agg(F.collect_set("word_index").alias("_words")))
    vector = F.udf(_sparse, VectorUDT(), useArrow=False)
    known = F.coalesce("_words", F.array().cast("array<bigint>"))
    return model_input(records).join(held, "line_no", "left").withColumn("word_vector", vector(F.lit(size), known))


def fit_record_classifier(train_records: DataFrame, max_iter: int = 100, penalty: float = 0.01) -> ReviewModel:
    """Fit the classifier of whole records (line_no, timestamp, label, reviews)."""
    vocab, size = _stored_vocabulary(words(train_records))
    stages = Pipeline(stages=[
        VectorAssembler(inputCols=["word_vector", "epoch_seconds"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=penalty),
    ])
    # Fitting reads its input more than once.
    vectors = _record_vectors(train_records, vocab, size).select("label", "word_vector", "epoch_seconds")
    return ReviewModel(vocab, size, stages.fit(stored(vectors, "review_vectors")))


def score_records(model: ReviewModel, records: DataFrame) -> DataFrame:
    """Every record with the model's prediction; words outside the vocabulary have no influence."""
    return model.stages.transform(_record_vectors(records, model.vocabulary, model.size))


def save_model(model: ReviewModel, path: str) -> None:
    """Write vocabulary and stages under ``path``, replacing an earlier model."""
    model.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
    model.stages.write().overwrite().save(f"{path}/stages")


def load_model(spark: SparkSession, path: str) -> ReviewModel:
    vocab = spark.read.parquet(f"{path}/vocabulary")
    return ReviewModel(vocab, vocab.count(), PipelineModel.load(f"{path}/stages"))


def accuracy(scored: DataFrame) -> Column:
    return F.avg((F.col("prediction") == F.col("label")).cast("double"))
