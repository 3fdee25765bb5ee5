"""Health-record conversion and hospital operations reporting on Spark.

The built-in jobs are listed in :mod:`chartferry.jobs`. Each takes a SparkSession and a table
source and returns a DataFrame.
"""

from chartferry.settings import Settings

__all__ = ["Settings"]
