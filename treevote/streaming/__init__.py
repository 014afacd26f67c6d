"""Structured Streaming jobs over the detector feed."""
