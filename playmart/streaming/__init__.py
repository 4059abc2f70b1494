"""Structured Streaming jobs that incrementally update a store's tables.

Events may arrive weeks late and must not be dropped, so no job uses a watermark. Aggregates are
kept in Spark's state store. Per-event state is too large for it and goes in month-partitioned
tables, from which each batch reads only the affected time range. Results do not depend on batch
sizes or on when a job is restarted.
"""
