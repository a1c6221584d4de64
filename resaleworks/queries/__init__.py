"""Predefined queries over a data folder that contains one `<table>.parquet` per table.

Each query takes (spark, folder) and returns a DataFrame. Queries that write files use a new
subfolder of the shared checkpoint folder; call the jobs in `plans` to choose the output path. The
`*_sql` modules provide independent DuckDB SQL reference implementations for the tests.
"""
