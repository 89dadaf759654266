"""Connected components of a link table, by alternating stars.

Each step links every node to the smallest id next to it, first among its larger
neighbours, then among its smaller ones, until all links point straight at the smallest
id of their component. A step is two keyed minimums, each joined to the links. It turns
every link into one other, so their number never grows and repeats need no removal on the
way. No node's neighbours are collected, so a component may hold a third of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back, cutting its lineage."""
    path = scratch_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_repeated_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Leave one of the rows that share id and text; rows without an id all stay.

    The ids that occur more than once are stored first. As they are few or none, Spark sends them to
    all tasks, and no other row moves.
    """
    repeated = stored(docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").select(id_col),
                      "repeated_ids")
    return docs.join(repeated, id_col, "left_anti").unionByName(
        docs.join(repeated, id_col, "left_semi").dropDuplicates([id_col, text_col]))


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every node of the links; ``root`` is the smallest id it is linked to.

    Nodes without a link do not appear. Null ends, self links and repeated links are ignored.
    """
    pairs = stored(links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                   .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v"))), "links")
    one_link_each = False
    while True:
        # The smaller end of each link gives way to the smallest node that it is linked to itself.
        least = pairs.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m"))
        pairs = stored(pairs.join(least, "v", "left").select(
            "u", F.coalesce("m", "v").alias("v"), F.col("m").isNotNull().alias("moved")), "links")
        if one_link_each and pairs.where("moved").isEmpty():
            break
        # Of the smaller nodes next to a node, the smallest one gets the links to all others.
        least = pairs.groupBy("u").agg(F.min("v").alias("m"))
        pairs = stored(pairs.join(least, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"),
            (F.col("v") != F.col("m")).alias("moved")), "links")
        one_link_each = pairs.where("moved").isEmpty()
    return pairs.select(F.explode(F.array("u", "v")).alias("node"), F.col("v").alias("root")).distinct()
