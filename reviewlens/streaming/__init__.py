"""Structured Streaming versions of ingest, dedup and labeling.

Review files landing in a folder are read as a file stream with the declared schema.
Progress lives in a checkpoint folder, so a restarted query resumes where it stopped, and
every sink writes idempotently per micro-batch id, so a replayed batch never adds rows twice.
"""
