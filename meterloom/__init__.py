"""Spark reports, voltage models and streaming jobs for a fleet of household electricity meters."""

__version__ = "0.1.0"
