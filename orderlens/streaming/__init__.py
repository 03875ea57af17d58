"""Structured Streaming jobs that keep tables up to date and resume from their checkpoints."""
