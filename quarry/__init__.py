"""quarry: PySpark jobs for click logs, versioned dimensions, stored and streamed text,
train timetables, review classifiers and digit classifiers.

Every job is a composition of Spark DataFrame, Structured Streaming and MLlib operators.
Transforms take and return DataFrames; jobs that read or write storage take their paths
as arguments. See README.md for the list of jobs.
"""

from quarry.session import build_session, scratch_path, table

__all__ = ["build_session", "scratch_path", "table"]
