"""Structured Streaming jobs that incrementally update tables as logs arrive.

Log lines can arrive days late and files can be delivered twice. Most of these jobs put no bound on either, so streaming
state would have to retain every request forever. Instead, they store requests in tables partitioned by day, and each
micro-batch reads only the time ranges it affects. Batches are idempotent: a replay after a restart never double-counts.
"""
