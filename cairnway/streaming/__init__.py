"""Streaming jobs. Each turns a message stream into output branches started by a ``Run``."""
