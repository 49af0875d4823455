"""Structured Streaming jobs. Each takes a stream and a warehouse and returns the started query.

Checkpointed offsets replace the polling jobs' lookback window, so late rows are never missed.
Every write is keyed by micro-batch ID, so replaying a batch is idempotent.
"""
