"""Structured Streaming jobs that stage deliveries as they arrive."""
