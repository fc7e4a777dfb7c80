"""Tests for the LLM training data jobs."""
