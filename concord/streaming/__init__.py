"""Structured Streaming versions of the incremental jobs.

Each ``start_*`` function takes a streaming DataFrame, a checkpoint folder
and a sink folder and returns the running ``StreamingQuery``.  Progress
lives in the checkpoint, so a stopped query restarts where it left off;
every sink write is idempotent per micro-batch, so a batch replayed after a
failure neither loses nor repeats rows.
"""
