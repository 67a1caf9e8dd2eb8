"""Structured Streaming jobs. Each takes its source, its tables and a `Run`, and returns the started query."""
