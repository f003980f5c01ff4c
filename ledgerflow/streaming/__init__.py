"""Structured Streaming jobs: collection cycles, checkpointed ingest, dedupe and rollups.

Every job is a ``foreachBatch`` sink whose writes are keyed by the batch id
(dynamic partition overwrite), so a batch replayed after a failure or restart
rewrites its own output instead of adding to it, and the checkpoint commits
the source offsets only after the writes succeed.
"""
