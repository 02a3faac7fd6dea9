"""Domain questions, one module per data family.

Each question is a lazy function of DataFrames. Next to it sits a runner that
takes ``(spark, tables_dir)`` and reads the Parquet tables it needs, and, where
the answer can be stated in plain SQL, the same answer in DuckDB SQL (one view
per table), which the tests compare against.
"""
