"""Incremental loading of landed files and continuously maintained statistics."""
