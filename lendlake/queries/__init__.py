"""Jobs and reports exposed as functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` holds the raw input tables. Queries that write use a scratch lake under the cluster's
`spark.checkpoint.dir` and read their results back from it; use `lendlake.jobs` for a persistent lake.
"""
