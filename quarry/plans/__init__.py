"""End-to-end jobs, one module per data domain.

Each job is a plain function over DataFrames; the ``(spark, tables_dir)`` entry points load
the named Parquet tables from ``tables_dir`` and run the job over the whole of them.
"""
