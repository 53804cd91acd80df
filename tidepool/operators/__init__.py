"""Operators over decoded tables: aggregations, windows, change replay, joins."""
