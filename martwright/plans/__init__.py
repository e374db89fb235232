"""Batch jobs, with one package per subject area.

A job takes a SparkSession and the source table directory, and returns a DataFrame. Each package
lists its jobs in ``__all__`` and provides equivalent plain SQL queries in its ``sql`` module.
"""
