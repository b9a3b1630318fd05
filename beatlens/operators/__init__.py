"""Reusable DataFrame operators: ranking, station matching, keyed tables."""
