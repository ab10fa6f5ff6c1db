"""Named queries. Each takes a SparkSession and the input table directory and returns a DataFrame.

Queries that persist tables write them to a new directory under ``spark.checkpoint.dir``. To choose
the output directories, call the underlying `barsieve.jobs` and `barsieve.streaming` functions.
"""
