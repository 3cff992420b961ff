"""Structured Streaming jobs that keep the derived tables current as log rows land."""
