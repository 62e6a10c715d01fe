"""Whole jobs: each reads a folder of stored tables and returns a result DataFrame."""
