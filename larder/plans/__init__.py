"""Prebuilt pipelines that run the loads and operators.

Each takes a SparkSession and a directory of source tables, uses a temporary warehouse if needed,
and returns a DataFrame.
"""
