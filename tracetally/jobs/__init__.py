"""Spark jobs, grouped by domain.

Every job has an entry point ``(spark, data_dir) -> DataFrame`` that reads the input tables from
``data_dir`` and writes any output to a new folder under ``spark.checkpoint.dir``. Jobs with
persistent output take a ``work_dir`` instead; a stream restarted with the same ``work_dir`` resumes
from its checkpoint. The functions and classes alongside each entry point implement its logic on
caller-supplied DataFrames and tables.
"""
