"""Operators for preparing text corpora: filtering, de-duplication, scanning and encoding.

Each module holds one operator that takes and returns DataFrames, and a small query
``(spark, tables_dir)`` that applies it to the tables in a folder. Nothing else in the
library imports this package.
"""
