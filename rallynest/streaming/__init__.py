"""Streaming tables that are updated incrementally as match or listing files arrive.

Each function returns a `LiveTable` whose checkpoint and data are stored under one output directory. Calling it again
with the same directory resumes from the checkpoint with exactly-once semantics.
"""
