"""Batch jobs and the logic they share with streaming jobs.

Each module defines DataFrame transformations, followed by the named queries: functions that take a
session and a data directory, read the input tables and return the result.
"""
