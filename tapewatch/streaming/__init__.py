"""Continuous forms of the monitors and the archiver (Structured Streaming)."""
