"""Structured Streaming jobs.

Every job reads a table as a file stream, keeps its progress (and any state)
in a checkpoint folder and writes with an idempotent sink: the file sink's
own commit log, or ``foreachBatch`` writes keyed by batch id or by row key.
A stopped job resumes from its checkpoint without losing or repeating rows.
"""
