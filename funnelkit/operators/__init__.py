"""Reusable DataFrame operators: ranking, range joins, upserts and checks."""
