"""Structured Streaming jobs over landing folders of Parquet batches.

Each job reads a folder where new Parquet files land, processes them in bounded
micro-batches (``maxFilesPerTrigger``), checkpoints its progress, and keeps its output
tables idempotent per ``batch_id`` so a restart neither repeats nor skips input.  Jobs run
with ``trigger(availableNow=True)``: they drain what has landed and stop by themselves.
"""
