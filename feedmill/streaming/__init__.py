"""Restartable Structured Streaming jobs over messages, landing files and run events."""
