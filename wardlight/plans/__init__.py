"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

They connect the input tables to the operators, models and streaming jobs, using the default settings. Any data
that a query writes goes to a new directory under ``spark.checkpoint.dir``.
"""
