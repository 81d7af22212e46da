"""Idempotent batch jobs that read from and write to given locations. Reruns do not duplicate rows."""
