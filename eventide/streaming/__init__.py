"""Checkpointed Structured Streaming forms of the jobs.

Every stream reads its feed with ``readStream``, writes through a sink that is
exactly-once or idempotent per micro-batch, and keeps progress and state in a
checkpoint below ``spark.checkpoint.dir``: a stopped or failed query restarted
on the same checkpoint continues without losing or repeating output.
"""
