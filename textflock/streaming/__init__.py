"""Structured Streaming jobs.

Every job reads its source with ``readStream`` and a declared schema and
handles each micro-batch in ``foreachBatch``.  Writes are idempotent per
micro-batch (a batch's output replaces its own partition, and versioned
state tables are keyed by batch id), and stream offsets live in the query
checkpoint, so a stopped job restarted on the same folders neither loses nor
repeats input.
"""
