"""Structured Streaming sources, stream transformations, state and idempotent sinks."""
