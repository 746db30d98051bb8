"""Predefined queries. Each takes a Spark session and a directory of tables (see ``sources.tables``).

Queries that also persist their result take an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
