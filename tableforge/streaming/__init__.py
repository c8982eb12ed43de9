"""Structured Streaming ingestion jobs with checkpointed, exactly-once output."""
