"""Batch jobs that update stored tables. Each write is atomic, and each job is safe to rerun."""
