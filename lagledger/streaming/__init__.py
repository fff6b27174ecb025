"""Streaming jobs that incrementally update stored tables as log files arrive.

Rows can arrive days late and must never be dropped. A watermark would drop them, and without one Spark's
state store would grow without bound, so the streams are stateless. Each micro-batch is merged into a
date-partitioned table, reading and rewriting only the affected partitions.

Every job takes the same arguments. ``output`` holds its tables and checkpoint; restarting with the same
output resumes without data loss or duplicates. By default a job processes the available data, stops, and
returns its table. With a trigger interval in ``every``, such as ``"1 minute"``, it keeps running.
``files_per_batch`` limits the size of a micro-batch.
"""
