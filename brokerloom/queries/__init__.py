"""Entry points that run each job and report on a dataset directory, using the default dates in ``standard``.

Each takes ``(spark, data_dir)`` and returns a DataFrame. The dataset is never modified: jobs write to a new
directory under ``spark.checkpoint.dir``. ``sql`` provides independent implementations of the same queries.
"""
