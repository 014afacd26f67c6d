"""Readers and cleaners for input tables and files."""
