"""Structured Streaming jobs that incrementally update tables as files arrive.

Sensor files can arrive weeks late and daily wearable data can be resent at any time, so most jobs
can't bound their state with a watermark. Instead, they persist state in tables partitioned by
calendar period, and each micro-batch reads only the partitions it affects.
"""
