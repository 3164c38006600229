"""Predefined queries: functions that take a session and a data directory and return a DataFrame.

Each query passes the directory's tables (see :mod:`burstlens.sources.tables`) to the operators and
jobs, using the dates and sheet versions in :mod:`burstlens.plans.inputs`. Any writes go to a new
directory under ``spark.checkpoint.dir``; the data directory is never modified. Each query module
has a matching ``*_sql`` module with plain SQL reference implementations for the tests.
"""
