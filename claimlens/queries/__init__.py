"""Predefined analytical queries over a folder of claim tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its
outputs to scratch space; call the job directly to choose the output location. The ``*_sql``
modules provide equivalent DuckDB queries wherever the logic can be expressed in SQL.
"""
