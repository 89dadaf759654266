"""Personal data in documents: fixed formats, and identifiers found by their contexts.

E-mail addresses, IP addresses, card and phone numbers have fixed formats and are found by
pattern. They also seed a bootstrapped search: the words next to them become contexts, a
context is trusted as far as the values seen in it are known to be personal, and unknown
values that hold digits are trusted as far as their best context is. Spark repeats this
scoring over the graph of contexts and values; values of well-trusted contexts are reported
as well. All work is DataFrame functions over the mentions of each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import stored, without_repeated_rows
from quarry.session import table

# A match can only begin where a run of its first characters begins, or where the last match
# ended; saying so, and giving nothing back inside runs, keeps long runs from costing their square.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*FORMATS, "context"]
_VALUE = r"(?<!\S)(?=[^\s0-9]*+[0-9])\S*[\p{L}0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

SCORING_STEPS = 3
TRUSTED = 0.8
_DOUBT = 2.0  # a context needs this many personal values to be trusted by a half


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    return (F.when(kind == "ip", value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(kind == "card", n.between(14, 19) & _luhn(digits))
            .when(kind == "phone", n.between(10, 15)).otherwise(True))


def mentions(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, kind, start, end, value, left, right) of all valid formats and digit-holding values.

    Positions count characters from 0, ends are exclusive; left and right are the next words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def found(pattern: str) -> Column:
        # The text between matches, and the matches: one piece more than there are matches.
        return F.when(text.rlike(pattern), F.arrays_zip(
            F.split(text, pattern, -1).alias("before"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")))

    formats = {**FORMATS, "context": _VALUE}
    each = F.array(*[F.struct(F.lit(k).alias("kind"), found(p).alias("found")) for k, p in formats.items()])
    rows = (docs.where(text.rlike("[0-9@]")).select(F.col(id_col).alias("doc"), F.explode(each).alias("e"))
            .where("e.found IS NOT NULL")
            .select("doc", "e.kind", F.posexplode("e.found").alias("n", "m")).select("doc", "kind", "n", "m.*"))
    line = Window.partitionBy("doc", "kind").orderBy("n")
    upto = line.rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("before") + F.coalesce(F.length("value"), F.lit(0))).over(upto)
    edge = r"[\s\p{Punct}]+"
    placed = rows.select(
        "doc", "kind", "value", end.alias("end"),
        F.lower(F.regexp_extract(F.right("before", F.lit(40)), r"(\S+)\s*$", 1)).alias("left"),
        F.lower(F.regexp_extract(F.left(F.lead("before").over(line), F.lit(40)), r"^\s*(\S+)", 1)).alias("right"))
    return (placed.where(F.col("value").isNotNull()).where(_valid(F.col("kind"), F.col("value")))
            .select("doc", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value",
                    F.regexp_replace("left", edge, "").alias("left"),
                    F.regexp_replace("right", edge, "").alias("right")))


def trusted_values(found: DataFrame) -> DataFrame:
    """Values of no known format whose contexts mostly hold personal data."""
    sides = F.explode(F.array(F.concat(F.lit("<"), "left"), F.concat(F.lit(">"), "right")))
    edges = stored(found.select("value", (F.col("kind") != "context").alias("known"), sides.alias("context"))
                   .where(F.length("context") > 1).distinct(), "contexts")
    scores = edges.groupBy("value").agg(F.max("known").cast("double").alias("score"))
    for _ in range(SCORING_STEPS):
        trust = (edges.join(scores, "value").groupBy("context")
                 .agg((F.sum("score") / (F.count("*") + _DOUBT)).alias("trust")))
        scores = stored(edges.join(trust, "context").groupBy("value").agg(
            F.when(F.max("known"), 1.0).otherwise(F.max("trust")).alias("score"),
            F.max("known").alias("known")), "scores").select("value", "score", "known")
        unknown = scores.where(~F.col("known") & (F.col("score") >= TRUSTED)).select("value")
        scores = scores.drop("known")
    return unknown


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, kind, start, end, value) of fixed formats and of values found by context.

    Null texts count as empty. Ids are not null, with one text each; repeated rows count once.
    Other columns are ignored.
    """
    found = stored(mentions(without_repeated_rows(docs, id_col, text_col), id_col, text_col), "mentions")
    line = Window.partitionBy("doc").orderBy("start", F.col("kind") == "context")
    base = F.col("kind") != "context"
    # Values that lie in or around a known format are that format, not news.
    apart = (found.withColumn("before", F.max(F.when(base, F.col("end"))).over(
                 line.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("after", F.min(F.when(base, F.col("start"))).over(
                 line.rowsBetween(1, Window.unboundedFollowing)))
             .where(base | ((F.coalesce("before", F.lit(0)) <= F.col("start"))
                            & (F.coalesce("after", F.col("end")) >= F.col("end")))).drop("before", "after"))
    apart = stored(apart, "values")
    news = apart.where(~base).join(trusted_values(apart), "value", "left_semi")
    columns = ["doc", "kind", "start", "end", "value"]
    return apart.where(base).select(columns).unionByName(news.select(columns))


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts per fixed format, a digest of those spans, and all spans.

    Spans are written kind:start:end, by start and then kind, joined by commas.
    """
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("span"),
                    (F.col("kind") != "context").alias("base"))
    per_doc = personal_data(docs, id_col, text_col).groupBy("doc").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS],
        F.sort_array(F.collect_list(span)).alias("spans"))

    def joined(spans: Column) -> Column:
        return F.coalesce(F.array_join(F.transform(spans, lambda s: s["span"]), ","), F.lit(""))

    return (docs.select(F.col(id_col).alias("id")).join(per_doc, F.col("id") == F.col("doc"), "left")
            .select(F.col("id").alias(id_col),
                    *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in FORMATS],
                    F.sha2(joined(F.filter("spans", lambda s: s["base"])), 256).alias("base_sha256"),
                    joined(F.col("spans")).alias("spans"),
                    F.coalesce("n_context", F.lit(0)).cast("long").alias("n_context")))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in ``documents``."""
    return personal_data_report(table(spark, tables_dir, "documents"))
