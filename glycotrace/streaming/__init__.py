"""Streaming jobs that incrementally update tables as recordings arrive.

Participants upload recordings with event times months apart, so any watermark would drop late
rows. The jobs keep their state in tables instead of the state store, and each micro-batch
recomputes only the affected keys. Every write uses the batch id as its table version, which makes
batch replays idempotent.

A job processes the available data, stops and returns its table. When rerun with the same
``output_dir``, it resumes with the new files. ``files_per_batch`` limits the size of a batch, and
a trigger ``interval`` such as "1 minute" keeps the job running.
"""
