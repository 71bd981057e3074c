"""Structured Streaming jobs: export ingestion as deliveries arrive, and scoring of arriving visits."""
