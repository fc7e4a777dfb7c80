"""Batch analyses of the typed ``commune_year`` table."""
