"""Batch jobs, with one package per platform domain.

Modules contain DataFrame transformations and *queries*: functions of ``(spark, data_dir)`` that
apply them to the tables in a directory. Queries that write output also take a ``target`` directory,
which defaults to a new directory under ``spark.checkpoint.dir``.
"""
