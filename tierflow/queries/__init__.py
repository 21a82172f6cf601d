"""Jobs and reports exposed as functions of ``(spark, data_dir)`` over an exported dataset.

A dataset is a folder of Parquet tables (see ``dataset``). Reports are read-only. Jobs write to
their own scratch lake and return the output. Each query module has a companion ``_sql`` module
with equivalent DuckDB SQL; the tests compare their results.
"""
