"""Structured Streaming jobs.

Every job writes each micro-batch to a folder named by its batch id with
overwrite, so a batch replayed after a failure replaces its own output and
never duplicates it; the stream's checkpoint records which batches committed.
"""
