"""End-to-end jobs, from stored tables to results.

Each topic has generic entry points that take DataFrames, and built-in jobs that take
``(spark, data_dir)`` and read from a ``Warehouse``. Jobs that write output also take an
``output_dir`` and overwrite only the subdirectories listed in their docstrings.

The ``.sql`` file of the same name next to a job holds its DuckDB reference query; see ``plain_sql``.
"""
