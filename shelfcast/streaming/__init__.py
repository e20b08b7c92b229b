"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Rows may arrive months late and must not be dropped, so there is no watermark. Without one,
Spark's state store would grow unbounded, so these jobs keep their state in partitioned tables
instead. Each micro-batch overwrites only the affected partitions, publishes state and results
in one release, and is idempotent on replay, which gives exactly-once results across restarts.
Products and plans are read as of the start of the stream.
"""
