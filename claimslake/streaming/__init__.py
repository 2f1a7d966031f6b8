"""Structured Streaming jobs for the wearable-activity stream."""
