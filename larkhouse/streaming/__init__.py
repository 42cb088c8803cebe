"""Structured Streaming jobs that update tables incrementally.

Devices upload backlogs weeks late, and a watermark must not drop that data. Most of these jobs therefore keep
their state in tables partitioned by period and device, where a micro-batch reads only the affected partitions.
Spark's state store would have to hold the entire history.
"""
