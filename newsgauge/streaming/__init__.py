"""Streaming jobs that process feed or staging files as they arrive.

The ``stream_`` jobs read the feeds from a landing area or a table folder. Each writes its table and
checkpoint to ``output_dir`` and resumes from there. A temporary folder is used if none is given.

Rows can arrive weeks late, so these jobs use no watermark: the final tables are the same regardless
of arrival order, batching or restarts. Per-country aggregates are small and use Spark's state
store. Per-event and per-mention state would be too large for the executors, so it is stored in
partitioned tables, and each micro-batch reads only the partitions it can affect.
"""
