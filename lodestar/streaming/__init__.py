"""Structured Streaming jobs: popularity, hub assignment and load, and streaming k-center.

State lives in Spark's checkpointed state stores; results land in tables that each
micro-batch rewrites idempotently, so a restarted query neither loses nor repeats rows.
"""
