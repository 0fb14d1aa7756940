"""Structured Streaming jobs for the stream that multiplexes all three record kinds."""
