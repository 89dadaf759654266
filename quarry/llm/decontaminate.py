"""Finding test passages in documents with a distributed positional inverted index.

The index holds one posting for every document word that begins three words in a row which
some test item holds too. A posting says where the word stands and which words stand around
it, so it is all that later steps need of the document. A phrase is ten consecutive words of
an item, or a whole shorter item. Phrases whose words all line up are exact matches; phrases
with at least eight of ten words in place are proximity matches. As two words at most are out
of place, one of any three triples without a common word is whole. So each phrase looks up the
three such triples that are rarest in the documents, and the words around both ends are
compared at equal offsets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import stored
from quarry.llm.exact_dedup import lower_ascii
from quarry.session import table

PHRASE_WORDS = 10
NEAR_WORDS = 8
_RUN = 3
_BEFORE = PHRASE_WORDS - _RUN  # a phrase begins at most so many words before a triple of its own
_AROUND = PHRASE_WORDS + _BEFORE
_BLOCK = 256
# Places, within a phrase, of three triples without a common word.
_APART = [(0, 3, 6), (0, 3, 7), (0, 4, 7), (1, 4, 7)]
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_array(text: Column) -> Column:
    """Words in order; an empty string may stand before the first and after the last word."""
    return F.split(lower_ascii(text), _BETWEEN_WORDS)


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    words = word_array(text)
    return (F.size(words) - (F.element_at(words, 1) == "").cast("int")
            - ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")).cast("long")


def word_runs(texts: DataFrame, words: Column, lengths: list[int]) -> DataFrame:
    """One row per word and length: position, run (hash of so many words from there) and around.

    ``around`` holds the hashes of the words from seven before to nine after, null beyond the
    text. Other columns stay. Long texts are cut into blocks first, so no row carries a whole text.
    """
    none = F.lit(None).cast("long")
    others = texts.columns
    hashed = texts.select(*others, F.concat(F.array_repeat(none, _BEFORE), F.transform(words, lambda w: F.xxhash64(w)),
                                            F.array_repeat(none, PHRASE_WORDS - 1)).alias("hashes"))
    # The outer forms, as the plain ones first filter on the array and so split every text twice.
    blocks = hashed.select(*others, "hashes", F.explode_outer(
        F.sequence(F.lit(0), F.greatest(F.size("hashes") - _AROUND, F.lit(0)), F.lit(_BLOCK))).alias("start"))
    blocks = blocks.select(*others, "start", F.slice("hashes", F.col("start") + 1, _BLOCK + _AROUND - 1).alias("block"))
    places = blocks.select(*others, "start", "block", F.explode_outer(
        F.sequence(F.lit(0), F.greatest(F.size("block") - _AROUND, F.lit(0)))).alias("i"))
    places = places.withColumn("length", F.explode(F.array(*map(F.lit, lengths))))
    run = F.xxhash64(*[F.when(F.col("length") > i, F.get("block", F.col("i") + _BEFORE + i)) for i in range(_RUN)])
    return places.select(*others, (F.col("start") + F.col("i")).alias("position"), run.alias("run"),
                         F.slice("block", F.col("i") + 1, _AROUND).alias("around"))


def item_runs(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, item_id, n_words, place, run, around) of every test item, as a stored table."""
    texts = items.select(F.col(id_col).cast("string").alias("item_id"), F.col(text_col).alias("t")).distinct()
    texts = texts.where("item_id IS NOT NULL").select(
        F.xxhash64("item_id", "t").alias("item"), "item_id",
        F.filter(word_array(F.col("t")), lambda w: w != "").alias("words"))
    texts = texts.withColumn("n_words", F.size("words")).where("n_words > 0")
    return stored(word_runs(texts, F.col("words"), [_RUN]).drop("words").withColumnRenamed("position", "place")
                  .where(F.col("place") <= F.greatest(F.col("n_words") - _RUN, F.lit(0))), "items")


def rarest_runs(items: DataFrame, postings: DataFrame) -> DataFrame:
    """The rows of ``items`` to look up: three triples of each phrase, all of an item under ten words."""
    seen = postings.groupBy("run").agg(F.count("*").alias("postings"))
    phrase = Window.partitionBy("item").orderBy("place").rowsBetween(0, _BEFORE)
    counts = items.join(seen, "run", "left").select(
        "item", "place", "n_words", F.collect_list(F.coalesce("postings", F.lit(0))).over(phrase).alias("n"))
    rarest = F.least(*[F.struct(reduce(Column.__add__, [F.get("n", F.lit(i)) for i in apart]).alias("postings"),
                                F.array(*map(F.lit, apart)).alias("apart")) for apart in _APART])["apart"]
    long = F.col("n_words") >= PHRASE_WORDS
    chosen = counts.where(~long | (F.col("place") <= F.col("n_words") - PHRASE_WORDS)).select(
        "item", "place", F.explode(F.when(long, rarest).otherwise(F.array(F.lit(0)))).alias("ahead"))
    return items.join(chosen.select("item", (F.col("place") + F.col("ahead")).alias("place")).distinct(),
                      ["item", "place"])


def phrase_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc, position, n_words, item_id, exact): every exact and proximity match of a phrase, once.

    ``position`` is that of the first word, from 0 or 1. Null and empty texts and items match
    nothing. Repeated items and repeated documents count once. Other columns are ignored.
    """
    items = item_runs(items, item_col, item_text_col)
    # Items of one or two words need runs of that length; there are three lengths at most.
    lengths = [r[0] for r in items.select(F.least("n_words", F.lit(_RUN))).distinct().collect()]
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("t"))
    postings = stored(word_runs(texts, word_array(F.col("t")), lengths or [_RUN]).drop("t")
                      .join(items.select("run").distinct(), "run"), "postings")
    sought = stored(rarest_runs(items, postings), "rarest").withColumnRenamed("around", "expected")
    in_place = reduce(Column.bitwiseOR, [
        F.when(F.get("around", F.lit(i)) == F.get("expected", F.lit(i)), 1 << i).otherwise(0) for i in range(_AROUND)])
    size = F.least("n_words", F.lit(PHRASE_WORDS))
    enough = F.least("n_words", F.lit(NEAR_WORDS))
    first = F.col("place") - _BEFORE + F.col("i")
    held = F.bit_count(F.expr(f"shiftright(in_place, i) & (shiftleft(1, least(n_words, {PHRASE_WORDS})) - 1)"))
    return stored(
        postings.join(sought, "run")
        .select("doc", "position", "item_id", "place", "n_words", in_place.alias("in_place"))
        .where(F.bit_count("in_place") >= enough)
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(_BEFORE))))
        .where((first >= 0) & (first <= F.col("n_words") - size) & (held >= enough))
        .select("doc", (F.col("position") - _BEFORE + F.col("i")).alias("position"), size.alias("n_words"),
                "item_id", (held == size).alias("exact")).distinct(), "matches")


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: what it shares with the test items.

    n_words and n_hit count the document's words and those inside exact matches, n_items and
    items_sha256 the items matched, n_near the items with exact or proximity matches.
    """
    matches = phrase_matches(docs, items, id_col, text_col)
    # Words first, then documents: both sums combine inside tasks before they are shuffled.
    hit = F.explode(F.sequence("position", F.col("position") + F.col("n_words") - 1))
    words = (matches.where("exact").select("doc", hit.alias("position")).distinct()
             .groupBy("doc").agg(F.count("*").alias("n_hit")))
    found = matches.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("found"),
        F.count_distinct("item_id").alias("n_near"))
    zero = F.lit(0).cast("long")
    ids = F.coalesce("found", F.array().cast("array<string>"))
    return (docs.select(F.col(id_col).alias("doc"), word_count(F.col(text_col)).alias("n_words"))
            .join(words.join(found, "doc", "right"), "doc", "left")
            .select(F.col("doc").alias(id_col), "n_words", F.coalesce("n_hit", zero).alias("n_hit"),
                    F.size(ids).cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated"),
                    F.coalesce("n_near", zero).alias("n_near")))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The documents without an exact match, with all their columns."""
    hit = phrase_matches(docs, items, id_col, text_col).where("exact").select(F.col("doc").alias(id_col)).distinct()
    return docs.join(hit, id_col, "left_anti")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in ``documents``."""
    return contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
