"""Schemas, readers and writers. All library I/O goes through this package."""
