"""Scheduled jobs, each parameterized by its input and output locations."""
