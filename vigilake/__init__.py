"""Load, curate, search and analyse medical-device adverse-event reports with Spark."""

__version__ = "0.1.0"
