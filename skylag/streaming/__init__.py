"""Structured Streaming jobs on the flight feed.

Each `start_*` function takes a subscription and a store and returns the running job. No job sets a
watermark, because reports can arrive weeks late and must still be counted. Spark's state store therefore
holds only totals per code; state that grows over time is merged into the store's tables. Results are
independent of row order, batch boundaries and restarts.

The named queries run a job over a data folder's entire feed and return the stored result.
"""
