"""Review jobs: parse, profile, clean, split, build the vocabulary, train and score.

Training splits records by review key first, so all words of one review fall on the same
side, and fits the vocabulary on the training side only. The fitted model is saved in a place
named by the reviews it was trained on, and all batch and stream scorers load it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.lines import utf8_text
from quarry.ml import reviews as rv
from quarry.operators.relational import null_profile, partitions_for
from quarry.plans.text_stream import text_member
from quarry.session import checkpoint_root, scratch_path, stored, table
from quarry.sources.files import read_csv_typed
from quarry.sources.messages import Topic, publish, subscribe
from quarry.sources.tables import exists
from quarry.streaming.runner import batch_sink, read_batches, read_log, run_until_done

SPLIT_SEED = 1234
TRAIN_SHARE = 0.8
VOCABULARY_CAP = 50_000
# Review lines that one task parses, learns from and scores.
LINES_PER_TASK = 25_000
# The published lines are taken up in so many micro-batches.
STREAM_STEPS = 2
REVIEW_RECORD_SCHEMA = "key BINARY, value BINARY"


def null_profiles(parsed: DataFrame) -> DataFrame:
    """Null counts per parsed column, before ('parsed') and after ('filled') the fill."""
    before = null_profile(parsed, rv.REVIEW_FIELDS).select(F.lit("parsed").alias("stage"), "*")
    after = null_profile(rv.fill_constants(parsed), rv.REVIEW_FIELDS).select(
        F.lit("filled").alias("stage"), "*")
    return before.unionByName(after)


def impute_timestamps(parsed: DataFrame) -> DataFrame:
    """Missing timestamps become the mean epoch second of the others, truncated; null if all miss."""
    mean = parsed.agg(F.avg(F.unix_seconds("timestamp")).cast("bigint").alias("mean"))
    return parsed.crossJoin(F.broadcast(mean)).select(  # one row
        "line_no", F.coalesce(F.timestamp_seconds(F.unix_seconds("timestamp")), F.timestamp_seconds("mean"))
        .alias("timestamp"))


def product_trend(records: DataFrame) -> DataFrame:
    """Share of positive reviews per product and week, beside that of the product's last week with any.

    Records that are equal in all fields are one review.
    """
    reviews = records.select(rv.REVIEW_FIELDS).distinct().where(
        F.col("random2").isNotNull() & F.col("timestamp").isNotNull() & F.col("label").isin(0.0, 1.0))
    weeks = (reviews.groupBy(F.col("random2").alias("product"),
                             F.date_trunc("week", "timestamp").cast("date").alias("week"))
             .agg(F.count("*").alias("n_reviews"), F.avg("label").alias("positive_share")))
    return weeks.withColumn("previous_share", F.lag("positive_share").over(
        Window.partitionBy("product").orderBy("week")))


def product_trend_job(spark: SparkSession, reviews_csv: str) -> DataFrame:
    """`product_trend` of headerless CSV files, whose columns are typed by position."""
    records = read_csv_typed(spark, reviews_csv, rv.TYPED_SCHEMA, timestamp_format="yyyy-MM-dd HH:mm:ss")
    return product_trend(records.select([F.nullif(F.col(c), F.lit("")).alias(c) if kind == "string" else c
                                         for c, kind in records.dtypes]))


def word_rows(lines: DataFrame) -> DataFrame:
    records = rv.fill_constants(rv.parse_records(lines)).withColumnRenamed("random1", "review_id")
    return rv.words(records).select("line_no", "review_id", "token_pos", "word", "label")


def with_sides(records: DataFrame) -> DataFrame:
    return records.withColumn("split", rv.split_side(F.col("review_id"), SPLIT_SEED, TRAIN_SHARE))


def word_features(lines: DataFrame) -> DataFrame:
    """One-hot index and epoch seconds per word row; the vector has V + 1 slots."""
    records = rv.model_input(rv.fill_constants(rv.parse_records(lines)))
    rows = rv.words(records)
    vocab = rv.vocabulary(rows).select("word", "word_index")
    size = vocab.count() + 1
    return rows.join(vocab, "word").select(
        "line_no", "token_pos", F.lit(size).cast("int").alias("feature_size"),
        F.col("word_index").cast("int").alias("hot_index"),
        F.col("epoch_seconds").cast("bigint").alias("epoch_seconds"))


def spread_lines(lines: DataFrame) -> DataFrame:
    """The lines dealt over tasks by number: a large stored file may otherwise be the work of one."""
    return lines.repartition(partitions_for(lines, LINES_PER_TASK), "line_no")


def _parsed_once(records: DataFrame) -> DataFrame:
    """Records with their sides, stored, as training reads them many times."""
    return spread_lines(stored(with_sides(records), "review_records"))


def train(spark: SparkSession, lines: DataFrame, model_path: str, report_path: str) -> DataFrame:
    """Fit on the training reviews, save the model, and store the reports.

    Reports (under ``report_path``): null profile before and after filling, and the
    accuracy on each side. Returns the scored test-side word rows.
    """
    lines = spread_lines(lines)
    parsed = rv.parse_records(lines)
    null_profiles(parsed).write.mode("overwrite").parquet(f"{report_path}/null_profile")
    records = _parsed_once(rv.cleaned_records(lines))
    model = rv.fit_classifier(records.where(F.col("split") == "train"))
    rv.save_model(model, model_path)
    scored = rv.score(model, records)
    side_accuracy(scored).write.mode("overwrite").parquet(f"{report_path}/accuracy")
    return scored.where(F.col("split") == "test")


def side_accuracy(scored: DataFrame) -> DataFrame:
    return scored.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"),
                                       rv.accuracy(scored).alias("accuracy"))


def model_root(lines: DataFrame) -> str:
    """Where models trained on exactly these lines are saved, under the session's checkpoint folder."""
    content = lines.agg(F.count("*"), F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)"))).first()
    return f"{checkpoint_root(lines.sparkSession)}/quarry/review_models/{content[0]}_{content[1] or 0}"


def trained_model(spark: SparkSession, lines: DataFrame) -> rv.ReviewModel:
    """The saved classifier of these lines; trained first if there is none yet."""
    root = model_root(lines)
    if not exists(spark, f"{root}/words/stages/metadata/_SUCCESS"):
        train(spark, lines, f"{root}/words", f"{root}/reports")
    return rv.load_model(spark, f"{root}/words")


def train_on_records(spark: SparkSession, lines: DataFrame, model_path: str, report_path: str) -> DataFrame:
    """Fit the classifier of whole reviews, save it and its accuracy on both sides.

    Takes part: every record with a word and a label of 0 or 1. Returns the scored test side.
    """
    usable = F.col("label").isin(0.0, 1.0) & (F.size(F.filter(
        F.split(F.lower("reviews"), r"[ \t\n\x0B\f\r]"), lambda word: word != "")) > 0)
    records = _parsed_once(rv.cleaned_records(spread_lines(lines)).where(usable))
    model = rv.fit_record_classifier(records.where(F.col("split") == "train"))
    rv.save_model(model, model_path)
    scored = stored(rv.score_records(model, records).select("line_no", "review_id", "split", "label", "prediction"),
                    "review_predictions")
    side_accuracy(scored).write.mode("overwrite").parquet(f"{report_path}/record_accuracy")
    return scored.where(F.col("split") == "test")


def review_messages(lines: DataFrame) -> DataFrame:
    """One record per line: key = line_no, value = UTF-8 JSON ``{"text": line}``."""
    return lines.select(F.col("line_no").cast("string").alias("key"),
                        F.to_json(F.struct(F.col("line").alias("text"))).alias("value"))


def publish_reviews(lines: DataFrame, topic: Topic) -> int:
    """Publish the lines in parts that can be read side by side; returns the number of parts."""
    parts = partitions_for(lines, LINES_PER_TASK)
    ordered = lines.repartitionByRange(parts, "line_no").sortWithinPartitions("line_no")
    publish(review_messages(ordered), topic, "value", key="key")
    return parts


def run_scoring_stream(spark: SparkSession, topic: Topic, model: rv.ReviewModel, out_path: str,
                       log_path: str, checkpoint: str,
                       max_files: int | None = 1) -> DataFrame:
    """Score JSON-wrapped CSV review messages; one stored batch and one log row per batch.

    The model is loaded before the stream starts, not per batch. A failing batch fails the query.
    """
    records = subscribe(spark, topic, max_files, REVIEW_RECORD_SCHEMA)
    lines = records.select(F.col("key").cast("string").cast("bigint").alias("line_no"),
                           text_member(utf8_text("value")).alias("line"))
    cleaned = rv.cleaned_records(lines.where(F.col("line").isNotNull()))

    def scored(batch: DataFrame) -> DataFrame:
        return rv.score(model, batch).select("line_no", "token_pos", "word", "prediction")

    sink = batch_sink(out_path, log_path, transform=scored, count=lambda b: b.count())
    run_until_done(cleaned.writeStream.foreachBatch(sink), checkpoint)
    return read_batches(spark, out_path)


# --- entry points over the tables folder ---------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "review_lines")


def review_parse_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.parse_records(_lines(spark, tables_dir)).select("line_no", *rv.REVIEW_FIELDS)


def review_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profiles(rv.parse_records(_lines(spark, tables_dir)))


def review_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.cleaned_records(_lines(spark, tables_dir))


def review_timestamp_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute_timestamps(rv.parse_records(_lines(spark, tables_dir)))


def review_word_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_rows(_lines(spark, tables_dir))


def review_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.vocabulary(word_rows(_lines(spark, tables_dir)))


def review_vocabulary_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.capped_vocabulary(word_rows(_lines(spark, tables_dir)), VOCABULARY_CAP)


def review_word_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_features(_lines(spark, tables_dir))


def review_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = rv.parse_records(_lines(spark, tables_dir)).select(
        F.col("random1").alias("review_id")).distinct()
    return with_sides(keys)


def train_text_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    root = model_root(lines)
    test = train(spark, lines, f"{root}/words", f"{root}/reports")
    return test.select("review_id", "line_no", "token_pos", "word", "label", "prediction")


def train_review_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    root = model_root(lines)
    test = train_on_records(spark, lines, f"{root}/records", f"{root}/reports")
    return test.select("line_no", "review_id", "label", "prediction")


def text_classifier_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    model = trained_model(spark, lines)
    records = with_sides(rv.cleaned_records(lines))
    return side_accuracy(rv.score(model, records))


def score_text_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    model = trained_model(spark, lines)
    null_profiles(rv.parse_records(lines)).write.parquet(scratch_path(spark, "review_scores", "null_profile"))
    return rv.score(model, rv.cleaned_records(lines)).select("line_no", "token_pos", "word", "prediction")


def text_model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "review_classifier_roundtrip")
    records = with_sides(rv.cleaned_records(_lines(spark, tables_dir)))
    model = rv.fit_classifier(records.where(F.col("split") == "train"))
    rv.save_model(model, path)
    reloaded = rv.load_model(spark, path)
    test = records.where(F.col("split") == "test")
    keys = ["line_no", "token_pos"]
    before = rv.score(model, test).select(*keys, F.col("prediction").alias("before"))
    after = rv.score(reloaded, test).select(*keys, F.col("prediction").alias("after"))
    return before.join(after, keys, "full_outer")


def _scored_stream(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = _lines(spark, tables_dir)
    topic = Topic.folder(scratch_path(spark, "review_topic"))
    per_step = -(-publish_reviews(lines, topic) // STREAM_STEPS)
    out = scratch_path(spark, "review_scores", "rows")
    log = scratch_path(spark, "review_scores", "log")
    rows = run_scoring_stream(spark, topic, trained_model(spark, lines), out, log,
                              scratch_path(spark, "review_scores", "checkpoint"), max_files=per_step)
    return rows, read_log(spark, log)


def score_text_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _ = _scored_stream(spark, tables_dir)
    return rows.select("line_no", "token_pos", "word", "prediction")


def shares_per_batch(scored: DataFrame, log: DataFrame) -> DataFrame:
    """batch_id, n_words, n_positive and their share for every logged micro-batch, empty ones included."""
    counts = scored.groupBy("batch_id").agg(F.count("*").alias("n_words"),
                                            F.count_if(F.col("prediction") == 1.0).alias("n_positive"))
    return (log.select("batch_id").join(counts, "batch_id", "left").fillna(0, ["n_words", "n_positive"])
            .withColumn("positive_share", F.try_divide("n_positive", "n_words")))


def review_stream_scores_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares_per_batch(*_scored_stream(spark, tables_dir))


def review_stream_batch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, log = _scored_stream(spark, tables_dir)
    return log
