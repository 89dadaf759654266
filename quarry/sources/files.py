"""Delimited files, lines of stored text files, and a stream of files as they arrive.

Text files are read with Spark's text source, which splits large files across tasks and
accepts any Hadoop file system URI. Files whose names Spark treats as hidden are listed and
read by :mod:`quarry.sources.objects`.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Token written for null, so that an empty string and a missing value stay apart.
NULL_TOKEN = "\\N"


def read_csv_strings(spark: SparkSession, path: str, sep: str = ",",
                     null_value: str = NULL_TOKEN, schema: str | None = None) -> DataFrame:
    """CSV with a header; every column is text (or as ``schema``), white space kept."""
    reader = (spark.read.option("header", True).option("sep", sep).option("escape", '"')
              .option("nullValue", null_value)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    return reader.schema(schema).csv(path) if schema else reader.csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str,
                   timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Headerless CSV matched to a declared schema by position; unparsable fields become null."""
    return (spark.read.schema(schema).option("mode", "PERMISSIVE").option("quote", '"').option("escape", '"')
            .option("timestampFormat", timestamp_format).csv(path))


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with a header and inferred types (an extra scan of the input)."""
    return (spark.read.option("header", True).option("sep", sep).option("inferSchema", True)
            .csv(path))


def write_delimited(df: DataFrame, path: str, sep: str = ",", null_value: str = NULL_TOKEN) -> None:
    """Overwrite ``path`` with delimited text and a header; white space is written as is."""
    (df.write.mode("overwrite").option("header", True).option("sep", sep).option("escape", '"')
     .option("nullValue", null_value)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_text_lines(spark: SparkSession, root: str, line_sep: str | None = None) -> DataFrame:
    """Lines of every visible file under ``root``: ``uri``, ``file_size``, ``line``.

    Without ``line_sep`` a line ends at LF, CR or CRLF and a final terminator adds no line.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    lines = reader.text(root)
    return lines.select(F.col("_metadata.file_path").alias("uri"),
                        F.col("_metadata.file_size").alias("file_size"),
                        F.col("value").alias("line"))


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """For streams of files started inside: look up a batch's files in one task per core.

    By default Spark starts a task for each file, up to 10,000 in a batch, and every one reports to the driver.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def watch_files(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Stream of files as they appear under ``root``: path, modificationTime and length.

    A trigger takes at most ``max_files`` files, oldest first; contents are not read. Spark passes
    over empty files and names that start with ``_`` or ``.``, though an empty file starts a batch.
    """
    reader = (spark.readStream.format("binaryFile").option("recursiveFileLookup", True)
              .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(root).select("path", "modificationTime", "length")
