"""Reusable DataFrame operators: cleaning rules and ordered operations that tolerate data skew."""
