"""Marts and summaries over the football datasets.

Each is provided as a DataFrame transformation, which also works on stored tables, and as a job
taking ``(spark, data_dir)`` that applies it to the source tables. All of them tolerate duplicate
rows, since sources contain duplicates and reruns append the same rows again.
"""
