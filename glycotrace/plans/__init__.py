"""Batch jobs. Each takes a Spark session, the study's data directory and an ``output_dir``.

With an ``output_dir``, a job writes its result there and reuses tables that other jobs have written
there, as long as their inputs are unchanged. Without one, reports are only returned, and jobs whose
purpose is to write a table use a new directory under ``spark.checkpoint.dir``.
"""
