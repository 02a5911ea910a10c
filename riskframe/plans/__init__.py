"""Job entry points.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame; each module lists its jobs in ``__all__``.
Jobs that write output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
