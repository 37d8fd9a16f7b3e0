"""Structured Streaming jobs: continuous curated ingest and request scoring.

Both sinks are written from ``foreachBatch`` keyed by the micro-batch id, and
a batch's output is committed only once; a batch replayed after a restart
finds its commit and is skipped, so nothing is lost or applied twice.
"""
