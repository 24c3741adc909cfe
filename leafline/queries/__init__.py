"""Predefined queries and jobs over a folder of landing tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
output take an ``output_dir``, which defaults to a scratch folder kept for the lifetime of the
application. ``sql/`` contains reference SQL for most results.
"""
