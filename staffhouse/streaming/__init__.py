"""Structured Streaming jobs that never drop late events and keep exactly-once semantics across restarts."""
