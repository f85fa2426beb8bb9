"""Structured Streaming jobs: continuous ingestion and continuously maintained tables.

Each job reads a stream, keeps its progress in a checkpoint folder so a
restart resumes where it stopped, and writes idempotently: a replayed
micro-batch rewrites exactly what it wrote before.
"""
