"""Threat-indicator analytics on Apache Spark: from feed responses to firewall block lists."""

__version__ = "0.1.0"
