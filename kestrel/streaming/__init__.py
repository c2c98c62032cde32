"""Streaming jobs: restartable, exactly-once ingest of event files."""
