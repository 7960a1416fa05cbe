"""Runnable jobs: the daily pipeline and its parts, reports and checks.

Each public job taking ``(spark, data_dir)`` reads the input tables of a
data folder, runs on Spark and returns its result as a DataFrame.  Jobs
that maintain tables write them into a fresh warehouse folder below the
session's checkpoint folder and return what they stored.
"""
