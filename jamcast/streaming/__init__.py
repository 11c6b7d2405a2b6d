"""Structured Streaming jobs: continuous ingest, archive, alerts and next-minute forecasts.

Every sink is a foreachBatch upsert keyed by the output's key and tagged with the
micro-batch id, so a restart from the checkpoint or a replayed micro-batch never
changes the stored result.
"""
