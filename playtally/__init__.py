"""Playtally: a Spark warehouse for mobile-game events, from topic messages to marts and models."""

__version__ = "0.1.0"
