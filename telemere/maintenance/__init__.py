"""Batch jobs that inspect, repair, rewrite or export stored tables."""
