"""Streaming jobs that incrementally update stored tables.

Rows can arrive days late, so these jobs do not use watermarks. State that grows with the fact data is kept in
date-partitioned Parquet tables instead of the state store, and each micro-batch reads only the dates it affects.
"""
