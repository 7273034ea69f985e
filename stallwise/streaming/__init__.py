"""Structured Streaming versions of the incremental jobs.

Each stream reads a table folder as a file stream, keeps its progress in a
checkpoint under the shared folder, and writes through idempotent sinks so a
restart neither loses nor repeats rows.
"""
