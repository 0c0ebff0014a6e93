"""Runnable jobs.  Each job takes a SparkSession and the folder that holds
the input tables, and returns its result as a DataFrame."""
