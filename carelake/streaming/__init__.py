"""Structured Streaming jobs driven by the appointment (and case) feeds.

Each job reads its feed with ``readStream`` and handles every micro-batch in
``foreachBatch``: the batch is merged into versioned tables on the shared
file system and the batch's epoch id is committed with it, so a restarted
query (same checkpoint location) neither loses nor double-applies a batch.
Late rows are never dropped: the current state keeps the latest
``loaded_at`` whatever order versions arrive in.
"""
