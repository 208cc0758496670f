"""Structured Streaming versions of the staging, settings, error-log, XML and sync jobs.

Each stream keeps its progress in a checkpoint folder, and every sink is either
Spark's exactly-once file sink or a ``foreachBatch`` writer that is idempotent per
batch id, so a restart after a stop neither loses nor repeats input.
"""
