"""Timestamp helpers for runs and their output paths."""

from datetime import datetime, timezone


def utc_now() -> datetime:
    """Return the current time as a timezone-aware UTC datetime."""
    return datetime.now(timezone.utc)


def format_path_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as a sortable directory name, such as ``20250407_120000_000123``."""
    return timestamp.strftime("%Y%m%d_%H%M%S_%f")
