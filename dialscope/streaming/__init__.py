"""Streaming jobs that incrementally update tables as records arrive.

Dialer records can arrive days late and must still be counted, so no job uses a watermark. Without a
watermark, Spark's state store would grow without bound. Each job therefore keeps its state in a partitioned
table, and each micro-batch reads and rewrites only the affected partitions.
"""
