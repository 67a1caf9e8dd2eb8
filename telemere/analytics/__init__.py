"""Batch analytics for sensors and buildings."""
