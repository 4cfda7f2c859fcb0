"""Structured Streaming jobs: landed files are picked up once, checkpointed, and applied."""
