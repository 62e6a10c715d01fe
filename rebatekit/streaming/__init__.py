"""Streaming forms of the fee, sales upload and approval jobs."""
