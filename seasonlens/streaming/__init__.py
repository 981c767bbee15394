"""Incremental versions of the season totals and contact counts."""
