"""Data sources and sinks: topic directories, the record stream and stored tables."""
