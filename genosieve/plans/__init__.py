"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

A plan only connects input tables to an analysis. Plans that write data take an `output` path, which defaults to a
new directory under `spark.checkpoint.dir`. `sql/` has reference SQL implementations of most plans for the tests.
"""
