"""Batch jobs that persist their results. All jobs are idempotent."""
