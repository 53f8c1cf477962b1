"""Predefined jobs that read a directory of tables, each callable as ``job(spark, data_dir)``.

Jobs that write output also take ``output_dir``, which defaults to a new directory under the
cluster's shared checkpoint directory. Each ``*_sql`` module holds DuckDB reference queries for the
matching job module, and the tests compare job results against them.
"""
