"""Spark jobs, grouped by domain.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write files also accept
``output``, which defaults to a new folder under ``spark.checkpoint.dir``. Most jobs have a ``.sql`` file
of the same name alongside them, which the tests use as an independent reference implementation.
"""
