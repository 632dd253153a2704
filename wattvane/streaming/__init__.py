"""Structured Streaming jobs.

These jobs never drop late data, so unbounded state is kept in Parquet tables instead of the state
store. Each micro-batch reads only the part of those tables that it affects.
"""
