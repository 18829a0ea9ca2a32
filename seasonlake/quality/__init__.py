"""Data quality checks: malformed lines, schema and value drift, duplicates and orphaned keys.

Most checks have two forms: a DataFrame function, which also works on target tables, and a
``(spark, data_dir)`` job that applies it to the source tables.
"""
