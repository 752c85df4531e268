"""Runnable jobs: each function takes a session and the folder holding the
tables (``<root>/<table>.parquet``), reads what it needs under the declared
schemas and returns the result as a DataFrame.

Jobs that publish tables or run streams also take or create an output folder;
see :mod:`shelfsync.jobs.sync` and :mod:`shelfsync.jobs.streams`.
"""
