"""Structured Streaming jobs that update published tables exactly once, even across restarts."""
