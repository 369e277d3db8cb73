"""Feed-specific loads and reports built on the rest of the library, one module per feed.

Functions that take ``(spark, data_dir)`` read a directory of raw inputs, one ``<name>.parquet``
per feed, and write their tables to a new `Workspace`. Each module has a companion ``<feed>_sql``
with equivalent DuckDB SQL queries, and the tests compare the results of the two.
"""
