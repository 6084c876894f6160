"""Structured Streaming jobs that process new files as they arrive in the landing tables.

Each job stores its tables and checkpoint in ``output``, and resumes after a stop or crash when
restarted with the same folder. Each micro-batch is written as the increment with its batch ID, so
replays are idempotent and no rows are lost or duplicated.

No job uses a watermark: estimates are revised years later, and late rows must never be dropped.
"""
