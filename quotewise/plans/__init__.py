"""Runnable jobs: each takes a SparkSession and the folder holding the
stored tables, and returns the job's result as a DataFrame."""
