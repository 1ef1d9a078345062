"""Structured Streaming jobs over landing folders, with checkpoints."""
