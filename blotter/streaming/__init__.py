"""Structured Streaming versions of the ingest jobs and of the live counts.

Each job takes a streaming DataFrame (any file, table or queue source with
the table's columns) and output folders, and returns the started
``StreamingQuery``.  Progress and state live in the checkpoint folder, which
must be on storage shared by the cluster; a stopped or failed job restarts
from it without losing or repeating input.
"""
