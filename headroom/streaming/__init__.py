"""Incremental (streaming) maintenance of stored results."""
