"""Shared distributed utilities that Spark does not provide."""
