"""Structured Streaming versions of the daily jobs.

Each job returns a started ``StreamingQuery``; progress lives in the given
checkpoint folder, so a stopped job resumes where it left off.  Sinks are
written from ``foreachBatch`` with dynamic partition overwrite keyed by the
micro-batch (or by keys that a batch fully determines), so a batch replayed
after a failure rewrites its own partitions instead of adding rows twice.
"""
