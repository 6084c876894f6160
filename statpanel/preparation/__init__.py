"""Single-step jobs that filter, clean, reshape or combine the landing tables.

These jobs do not deduplicate their input: duplicates and older fetches are retained, and
``row_id`` traces each row back to its source.
"""
