"""Structured Streaming jobs over listing snapshots and API responses.

Each job reads raw rows as a file stream, keeps its progress in a checkpoint
folder (so a stopped job resumes where it left off), and writes to a sink
that is exactly-once: Spark's file sink with its commit log, or a
foreachBatch writer that replaces the output of its batch id whole, so a
replayed batch never appends twice.
"""
