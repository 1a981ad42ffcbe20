"""Batch jobs that read from the landing zone and write to a workspace."""
