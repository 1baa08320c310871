"""Predefined jobs over a directory of data lake tables, with one package per domain.

Each job in a domain's `jobs` module takes `(spark, data_dir)` and returns a DataFrame. It applies the library's
functions to the standard tables with the standard parameters. Jobs that write data use the optional `output`
path, or a new directory under `spark.checkpoint.dir`, and return the stored data. Most jobs have an accompanying
`.sql` file with the equivalent DuckDB query.
"""
