"""Daily feed ingestion with Structured Streaming."""
