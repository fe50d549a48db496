"""Streaming ingest and incrementally maintained aggregates of the action log."""
