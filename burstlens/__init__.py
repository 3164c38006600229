"""Detect, featurize and classify edit bursts in a wiki's history and live feeds with Spark."""

__version__ = "0.1.0"
