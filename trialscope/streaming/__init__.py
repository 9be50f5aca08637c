"""Continuous jobs: landed files read as streams, each micro-batch applied exactly once."""
