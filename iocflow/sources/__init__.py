"""Readers and writers for input tables, the threat store, logs, topics and scratch storage."""
