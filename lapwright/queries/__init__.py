"""Predefined queries. Each takes a SparkSession and a directory of source tables and returns one DataFrame.

Queries that run a job write its outputs to a new directory under ``spark.checkpoint.dir``.
"""
