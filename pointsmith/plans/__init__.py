"""Batch jobs, grouped by subject area.

Each job takes a SparkSession and a source location and returns a DataFrame. Jobs that publish
tables also accept ``output_dir``, and write to scratch space if it is omitted.
"""
