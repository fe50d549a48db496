"""Readers and writers: the stored tables, raw-file ingest and result sinks."""
