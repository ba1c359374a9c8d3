"""Predefined queries over a directory of source tables.

Each takes `(spark, data_dir)`, where `data_dir` contains the tables as `NAME.parquet`, and returns
a DataFrame. Queries that persist tables write to `output_dir`, by default a new directory under
`spark.checkpoint.dir`. Queries expressible in plain SQL have an equivalent in `sql/NAME.sql`.
"""
