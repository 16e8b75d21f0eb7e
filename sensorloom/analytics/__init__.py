"""Batch telemetry analytics, implemented as DataFrame transformations."""
