"""Data sources and sinks. Every location is a path or a Hadoop URI."""
