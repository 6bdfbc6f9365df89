"""Schemas, readers of input tables and landing folders, and sinks."""
