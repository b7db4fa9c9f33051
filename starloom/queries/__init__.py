"""Entry points for every job and report. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains two source snapshots and the landed CSV records; see ``dataset`` for the layout. Queries that
write tables use a new directory under ``spark.checkpoint.dir``. The ``sql`` directory defines each query's result
in SQL, where possible.
"""
