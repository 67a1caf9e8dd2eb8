"""Batch audits of the message log, landing files and stored readings."""
