"""Exact de-duplication of documents by a 128-bit content hash, with bytes compared.

Texts are equal when identical after lower-casing A to Z. Rows are grouped by content hash
*and* normalised bytes, so texts that merely share a hash never meet. That grouping combines
copies inside each task first: a text held by a third of all rows leaves each task once.
The per-document rows carry only digests to the final join, which adaptive execution
splits when one text is very common.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import without_repeated_rows
from quarry.session import table

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character; null becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def text_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest",
                content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: ``id_col``, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest id stays, or the largest with
    ``keep="largest"``. A null text equals an empty one. Rows that repeat an id with equal
    texts are one document each and all carry ``kept`` of that id. Rows with a null id get a
    null ``kept`` unless another row of their group stays. Other columns are ignored, so
    their names cannot clash. No rows give no rows.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select(F.col(id_col).alias("id"), lower_ascii(F.col(text_col)).alias("t"))
    digests = [content_hash(F.col("t")).alias("h"), F.sha2("t", 256).alias("text_sha256")]
    groups = (texts.select("id", *digests, "t").groupBy("h", "text_sha256", "t")
              .agg(chosen("id").alias("keep_id"), F.count("*").alias("group_size"))
              .drop("t"))
    return (texts.select("id", *digests).join(groups, ["h", "text_sha256"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest") -> DataFrame:
    """The documents that stay, with all their columns; a repeated row stays once."""
    dropped = (text_copies(docs, id_col, text_col, keep).where(~F.col("kept"))
               .select(id_col))
    return without_repeated_rows(docs, id_col, text_col).join(dropped, id_col, "left_anti")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies in ``documents``: of equal texts the one with the largest doc_id stays."""
    return text_copies(table(spark, tables_dir, "documents"), keep="largest")


# The same result as plain SQL: texts compared directly, without hashes.
DOCUMENT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS t
    FROM documents)
SELECT doc_id, max(doc_id) OVER (PARTITION BY t) AS keep_id,
       count(*) OVER (PARTITION BY t) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY t) AS kept, sha256(t) AS text_sha256
FROM texts
"""
