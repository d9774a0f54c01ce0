"""Output sinks: Parquet tables with atomic commits and idempotent micro-batch writes."""
