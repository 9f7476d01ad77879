"""Reusable DataFrame steps: previous-period comparison, lookups with checked keys."""
