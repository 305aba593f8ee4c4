"""Readers, cleaners and writers for telemetry samples and their dimensions."""
