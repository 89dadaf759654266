"""A cascade of quality rules that asks the most telling cheap question first.

Rules are SQL conditions over a text, its words and a few counts of it. A document is
rejected by the first rule it breaks, and later rules are not computed for it. On a
sample, every rule is timed and its rejections are counted; the order then takes, again
and again, the rule that rejects most of the remaining documents per second of work. The order
changes how long a run takes and which of several broken rules is named, never what is kept.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import stored
from quarry.session import table

SAMPLE_ROWS = 2000
_SPACE = " \t\n\x0b\f\r"
_BROKEN = "[ \\t-\\r]+"

# Conditions that reject a document, by name. ``words`` are its runs of characters other than
# ASCII white space; the counts are those of `measured`.
BASE_RULES = {
    "few words": "n_words < 50",
    "repeated phrases": "100 * n_repeat_words > 50 * n_words",
}
RULES = {
    "symbols": "10 * n_symbols > n_words",
    "copied lines": "n_dup_lines > 4 AND 10 * n_dup_lines > 3 * (1 + regexp_count(text, '\\n'))",
    "capitals": "5 * regexp_count(text, '\\\\p{Lu}') > 2 * word_chars",
    "shouting": "10 * regexp_count(text, '[!?](?=[!? \\t-\\r]|$)') > 3 * n_words",
    "stutter": "5 * size(filter(words, (w, i) -> i > 0 AND w = words[i - 1])) > n_words",
    "words without letters": "2 * size(filter(words, w -> NOT w RLIKE '\\\\p{L}')) > n_words",
    "unfinished lines": "10 * regexp_count(text, '(?:\\\\.\\\\.\\\\.|…)[ \\t\\r]*(?:\\n|$)') "
                        "> 3 * (1 + regexp_count(text, '\\n'))",
    "unbroken runs": "2 * length(regexp_replace(text, '[!-~]{80,}', '')) < length(text)",
}


def _repeat_words(windows: str) -> Column:
    """Words inside runs of three whose hash in the array ``windows`` occurs more than once."""
    # One-element arrays give the sorted arrays a name, so they are not computed for every element.
    return F.expr(f"""
        CASE WHEN size(array_distinct({windows})) = size({windows}) THEN 0L ELSE
        transform(array(sort_array(transform({windows}, (h, i) -> struct(h, i)))), s ->
          transform(array(transform(filter(s, (x, j) ->
              (j > 0 AND s[j - 1].h = x.h) OR (j < size(s) - 1 AND s[j + 1].h = x.h)), x -> x.i)), p ->
            CAST(size(array_distinct(concat(p, transform(p, i -> i + 1), transform(p, i -> i + 2)))) AS BIGINT))[0])[0]
        END""")


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, text, words, n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    n_dup_lines counts lines with a word that equal an earlier line; n_repeat_words counts
    words in runs of three that occur twice or more, the first time included. Runs are
    compared by 64-bit hashes within one text. A null text is empty.
    """
    text = F.coalesce(text_col, F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACE))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                        F.when(trimmed == "", F.array().cast("array<string>"))
                        .otherwise(F.split(trimmed, _BROKEN)).alias("words"))
    spaces, symbols = (F.length("text") - F.length(F.translate("text", chars, ""))
                       for chars in (_SPACE, "#*$%&|<>"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    windows = F.expr("""CASE WHEN size(words) < 3 THEN CAST(array() AS ARRAY<BIGINT>) ELSE
        transform(sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2])) END""")
    counted = texts.select(
        "id", "text", "words", F.size("words").cast("long").alias("n_words"),
        (F.length("text") - spaces).cast("long").alias("word_chars"), symbols.cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long")
        .alias("n_dup_lines"), windows.alias("windows"))
    return counted.select(F.col("id").alias(id_col), *counted.columns[1:-1],
                          _repeat_words("windows").alias("n_repeat_words"))


def order_rules(docs: DataFrame, rules: dict[str, str] = RULES, id_col: str = "doc_id",
                text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> dict[str, str]:
    """``rules`` in the order of rejections per cost, both taken from about ``sample_rows`` documents.

    Each rule is timed alone. Rejections count only documents that no earlier rule rejects.
    """
    share = sample_rows / max(docs.count(), 1)
    picked = F.pmod(F.xxhash64(F.col(id_col), F.lit(11)), F.lit(1_000_000)) < int(share * 1_000_000) + 1
    sample = stored(measured(docs.where(picked), id_col, text_col), "rule_sample")

    def seconds(condition: str) -> float:
        began = time.perf_counter()
        sample.select(F.count_if(F.expr(condition)), F.max(F.length("text")), F.max(F.size("words"))).collect()
        return time.perf_counter() - began

    idle = min(seconds("false") for _ in range(3))
    cost = {name: max(min(seconds(rule), seconds(rule)) - idle, 0.001) for name, rule in rules.items()}
    # At most one row for each combination of broken rules.
    outcomes = sample.groupBy(*[F.coalesce(F.expr(rule), F.lit(False)).alias(f"r{i}")
                                for i, rule in enumerate(rules.values())]).count().collect()
    names, ordered = list(rules), {}
    while len(ordered) < len(names):
        gain = {name: sum(o["count"] for o in outcomes if o[i]) / cost[name]
                for i, name in enumerate(names) if name not in ordered}
        best = max(gain, key=lambda name: (gain[name], -cost[name]))
        ordered[best] = rules[best]
        outcomes = [o for o in outcomes if not o[names.index(best)]]
    return ordered


def apply_rules(docs: DataFrame, ordered: dict[str, str], id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, the counts of `measured`, base_failed, rejected_by and kept.

    ``ordered`` holds SQL conditions over the columns of `measured`; one that is null rejects
    nothing. The base rules come first, as their counts are returned anyway. rejected_by
    names the first rule that a document breaks. A null or empty text has too few words.
    Repeated rows are judged one by one; other columns are ignored; no rows give no rows.
    """
    base, rest = (F.coalesce(*[F.when(F.expr(rule), F.lit(name)) for name, rule in rules.items()],
                             F.lit(None).cast("string")) for rules in (BASE_RULES, ordered))
    judged = measured(docs, id_col, text_col).withColumn("broken", F.coalesce(base, rest))
    return judged.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.coalesce(F.col("broken").isin(*BASE_RULES), F.lit(False)).alias("base_failed"),
        F.col("broken").alias("rejected_by"), F.col("broken").isNull().alias("kept"))


def quality_rules(docs: DataFrame, rules: dict[str, str] = RULES, id_col: str = "doc_id",
                  text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """`apply_rules` with ``rules`` in the order that `order_rules` finds for these documents."""
    return apply_rules(docs, order_rules(docs, rules, id_col, text_col, sample_rows), id_col, text_col)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of ``documents`` the quality rules keep, with the counts they rest on."""
    return quality_rules(table(spark, tables_dir, "documents")).drop("rejected_by")
