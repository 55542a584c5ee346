"""Structured Streaming jobs that consume the live sensor feed.

Readings and their duplicates may arrive days late and out of order. An event-time watermark would drop some of them,
and state would grow unbounded without one. Event-time jobs therefore keep their state in their partitioned output
tables, and each micro-batch reads and overwrites only the affected partitions.
Every step is idempotent, so results do not depend on batch boundaries, arrival order or restarts.
"""
