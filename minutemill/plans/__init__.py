"""Predefined queries over a directory of archived tables.

Each query takes ``(spark, data_dir)``, composes the library's operators and jobs, and returns a
DataFrame. Any output is written to a new directory under ``spark.checkpoint.dir``. Additional
parameters, such as the export time, default to values that suit the sample archive.
"""
