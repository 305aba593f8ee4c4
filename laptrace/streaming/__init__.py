"""Structured Streaming jobs over telemetry samples as they arrive."""
