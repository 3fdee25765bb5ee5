"""Batch jobs.

Each job takes a SparkSession and a table source and returns a DataFrame. Jobs that write output
also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
