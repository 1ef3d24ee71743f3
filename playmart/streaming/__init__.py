"""Structured Streaming jobs that incrementally update warehouse tables.

Events can arrive many days late and must still be counted, so watermarks can't be used, and Spark's
state store would grow without bound. These jobs keep their state in tables instead, partitioned
by day, and each micro-batch reads only the partitions it needs. Each table records the last batch that
changed it, which gives exactly-once results across restarts.
"""
