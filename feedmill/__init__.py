"""Feedmill: validation, quarantine, erasure and reporting for retail JSON feeds on Spark."""

__version__ = "0.1.0"
