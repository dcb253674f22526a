"""Batch jobs: each reads from a source, applies operators and stores the result."""
