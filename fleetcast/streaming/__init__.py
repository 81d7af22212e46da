"""Structured Streaming jobs that incrementally update tables as data arrives.

Each ``start_*`` function takes a stream and a single output location for its tables and checkpoint, and
returns the running query. By default the query processes all available data and stops; pass ``every`` to
keep it running on a trigger interval. Restarting with the same location resumes from the checkpoint.

No job uses a watermark, because corrections arrive days late and no reading may be dropped. Per-reading and
per-bucket state is kept in the output table instead of the state store. Batch writes are idempotent, so a
batch can be retried safely after a failure.
"""
