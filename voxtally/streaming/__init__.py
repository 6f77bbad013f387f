"""Structured Streaming jobs built from the batch operators.

Every job keeps its progress (and any aggregation state) in a checkpoint
folder, so a stop and restart neither loses nor repeats input.  Results are
written as versions named after the micro-batch id: a re-run of a batch
after a failure overwrites its own version, which makes every write
idempotent, and readers always see a complete version.
"""
