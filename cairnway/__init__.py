"""Spark jobs for a catalogue of mountain huts and the GPS feed of a vehicle fleet."""

__version__ = "0.1.0"
