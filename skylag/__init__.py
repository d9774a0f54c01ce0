"""Batch and streaming flight punctuality analytics on Apache Spark."""

__version__ = "0.1.0"
