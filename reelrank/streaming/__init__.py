"""Structured Streaming versions of the incremental jobs.

The rating log and watch lists arrive as files. Each job reads them with a
file source, keeps its progress in a checkpoint folder and writes results so
that a stopped job restarted on the same folders ends with the same tables
as an uninterrupted run.
"""
