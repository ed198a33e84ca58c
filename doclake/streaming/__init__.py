"""Structured Streaming forms of the bronze and silver loads.

Every stream writes through ``foreachBatch`` into tables whose updates are
idempotent per micro-batch (partition replacement keyed by batch id, or keyed
upserts with a deterministic winner), so a batch replayed after a failure leaves
the same result and the checkpoint gives exactly-once output.
"""
