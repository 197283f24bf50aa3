"""Batch jobs and reports.

Each one is a DataFrame transformation, paired with an entry point of the form
``(spark, data_dir)`` that runs it on a directory of Parquet tables.
"""
