"""Batch jobs.

Each job takes a SparkSession and the input directory, and returns its main result. Jobs that write
outputs also take `out_dir`, which defaults to the application's shared scratch directory.
Each module has a companion `<module>_sql.py` with equivalent DuckDB queries, where expressible in SQL.
"""
