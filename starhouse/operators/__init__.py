"""Reusable DataFrame operators: keys, windows, joins, sketches and pair counts."""
