"""Tables that are replaced as a whole while others read them.

A table is a folder of numbered versions, each a folder of Parquet files. Spark marks a version
as complete once all of it is written, and readers take the newest complete one. So a table
can be replaced by a result computed from itself, a failed write leaves the last version in
place, and readers of an older version are not disturbed. Old versions are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_COMPLETE = "_SUCCESS"


def _file_system(spark: SparkSession, path: str):
    """(Hadoop path class, file system of ``path``)."""
    as_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return as_path, as_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    as_path, store = _file_system(spark, path)
    return store.exists(as_path(path))


def _versions(spark: SparkSession, root: str) -> dict[int, bool]:
    """Version numbers under ``root``, and whether each is complete."""
    path, store = _file_system(spark, root)
    if not store.exists(path(root)):
        return {}
    names = [status.getPath().getName() for status in store.listStatus(path(root))]
    return {int(name[1:]): store.exists(path(f"{root}/{name}/{_COMPLETE}"))
            for name in names if name[:1] == "v" and name[1:].isdigit()}


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the table in ``root``."""
    complete = [number for number, done in _versions(spark, root).items() if done]
    if not complete:
        raise FileNotFoundError(f"no complete version of a table in {root}")
    return spark.read.parquet(f"{root}/v{max(complete):08d}")


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version of the table in ``root`` and return that version.

    Of two writers that replace the same version, the later one fails.
    """
    number = max(_versions(df.sparkSession, root), default=0) + 1
    df.write.mode("errorifexists").parquet(f"{root}/v{number:08d}")
    return df.sparkSession.read.parquet(f"{root}/v{number:08d}")
