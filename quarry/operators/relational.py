"""Relational building blocks: bucketing, null profiles, keyed reductions and numbering.

Numbering a whole table gap-free is the one step Spark has no scalable primitive for: a
window without a partition runs in a single task. ``number_rows`` instead range-partitions
the rows, numbers them inside each partition and adds the running total of the partition
sizes, so the work stays spread over the cluster whatever the row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def partitions_for(df: DataFrame, rows_per_task: int) -> int:
    """Into how many partitions to deal work on ``df``, so that one task's share stays bounded.

    At least one for each core. Counting the rows of a stored table reads no columns.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))


def with_computed(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add costly columns that are computed once a row, and where this step stands.

    Spark copies the expression of an ordinary column into each filter and column that uses it, and
    moves such filters before a ``repartition``, where few tasks may hold the whole table.
    """
    return df.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))


def bucketize(value: Column, upper_bounds: Sequence, labels: Sequence[str],
              default: str | None) -> Column:
    """Label of the first strict upper bound that holds; null (or beyond all bounds) -> default."""
    expr = F.lit(default)
    for bound, label in reversed(list(zip(upper_bounds, labels))):
        expr = F.when(value < F.lit(bound), F.lit(label)).otherwise(expr)
    return F.when(value.isNull(), F.lit(default)).otherwise(expr)


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row holding the number of nulls in each column (0 on empty input)."""
    cols = list(columns or df.columns)
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols])


def null_counts_long(df: DataFrame, columns: Sequence[str], name_col: str = "column",
                     count_col: str = "n_null") -> DataFrame:
    """The null profile as one (column, count) row per column: one scan, then an unpivot."""
    wide = null_profile(df, columns)
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {pairs}) AS ({name_col}, {count_col})")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Per key, the row with the largest ``order_col``.

    A single aggregate with partial (map-side) combining, so a hot key never gathers its
    rows in one place; ties on ``order_col`` must be exact copies.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (df.groupBy(*keys)
            .agg(F.max_by(packed, F.col(order_col)).alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others]))


def number_rows(df: DataFrame, order_by: Sequence[Column], out_col: str,
                start: Column | int = 1, num_partitions: int | None = None) -> DataFrame:
    """Add consecutive numbers ``start, start + 1, ...`` in the given total order.

    Rows are range-partitioned on the order, sorted inside each partition and given their
    position there; the range-partitioned rows are checkpointed first, because range bounds
    come from sampling and must not change between the count and the numbering. The count
    per partition (one row per partition) is turned into offsets and broadcast back.
    ``order_by`` must be a total order (break ties) for the numbering to be repeatable.
    """
    spark = df.sparkSession
    n = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = (df.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))))
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded table, so a global window and a broadcast are safe.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")
                             .rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(out_col, (start_col + F.coalesce(F.col("_before"), F.lit(0))
                                  + F.col("_pos")).cast("bigint"))
            .drop("_part", "_pos", "_before"))
