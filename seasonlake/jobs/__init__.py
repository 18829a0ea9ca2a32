"""Predefined load jobs for the football datasets, each a function of ``(spark, data_dir)``.

A job reads the source tables in ``data_dir``, loads them into a new lake in the shared directory
with fixed run timestamps, and returns rows read back from that lake. Existing tables are not
modified, so a job can serve as a dry run before :func:`seasonlake.run_loader` does the real load.
"""
