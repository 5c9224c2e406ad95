"""Structured Streaming jobs that incrementally update stored tables.

Each job takes streaming DataFrames, such as those from ``sources.tables.read_stream``, and a
directory for its checkpoint and tables. When restarted on the same directory, it resumes from the
checkpoint. No job drops late-arriving data.
"""
