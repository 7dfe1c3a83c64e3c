"""Structured Streaming jobs that incrementally update stored tables as calls and link rows arrive.

They take the same ``source`` and ``output`` as the batch jobs, plus two more arguments:

``inbox``
    Input folder to watch for new Parquet files. If omitted, the source's own log or link table is
    replayed through the stream in several micro-batches, as a backfill.
``poll``
    Trigger interval, such as ``"1 minute"``; the job then runs until stopped.
    If omitted, the job processes all available data and returns the resulting table.

Each micro-batch is one commit. Rerunning a job with the same output resumes where it left off.
"""
