"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory is never modified. Plans that run a job do so in a new lake in the shared scratch
space, seeded from the directory, and return the job's stored output. ``sql/`` contains DuckDB SQL
equivalents of many plans; the tests compare the results of the two.
"""
