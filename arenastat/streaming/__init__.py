"""Structured Streaming jobs that keep the match analyses current as records arrive.

Every job keeps its progress (source offsets, state and commits) in its
checkpoint folder, so a stopped job resumes where it left off. Outputs are
written so that a batch replayed after a failure rewrites the same rows:
aggregates land as committed versions keyed by batch id, appended tables go
through Spark's exactly-once file sink or idempotent per-batch folders.
"""
