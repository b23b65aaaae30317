"""Structured Streaming jobs: file sync, current order status, streaming sales fact.

All run as restartable queries: progress lives in a checkpoint folder, the
sinks are either Spark's exactly-once file sink or ``foreachBatch`` writes
keyed by batch id, so a batch replayed after a failure rewrites the same
output instead of adding to it.
"""
