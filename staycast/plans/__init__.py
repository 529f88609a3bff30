"""Batch jobs.

Each job takes a SparkSession and the directory of the input tables and returns a DataFrame. Jobs
that write output also take ``out_dir``; without it they write to shared scratch space.
"""
