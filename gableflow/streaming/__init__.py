"""Structured Streaming building blocks: event-time operators, restartable sinks and job runners.

A streaming job is a function `(spark, <input paths>, output, run) -> RunningJob`. The same function can run
as a live stream, a scheduled incremental run or a one-off backfill.
"""
