"""Streaming jobs: the batch rules applied as rows and decisions arrive."""
