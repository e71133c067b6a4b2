"""End-to-end jobs. Each takes ``(spark, tables_dir)`` - a folder holding
the raw tables as ``<name>.parquet`` - and returns a DataFrame.

Jobs that write files or models write them under a fresh folder inside the
session's work area (see :mod:`reelrank.session`), so a run never replaces
another run's output.
"""
