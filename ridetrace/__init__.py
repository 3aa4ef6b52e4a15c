"""Analyse bus traces, journey plans and fare-card taps with Apache Spark."""

__version__ = "0.1.0"
