"""Batch publishing jobs. Each is safe to rerun and overwrites only its own output."""
