"""Structured Streaming jobs over the landing tables, restartable from checkpoints."""
