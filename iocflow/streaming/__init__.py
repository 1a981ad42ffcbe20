"""Streaming jobs. Each resumes from its own checkpoint without data loss or duplicates.

Records may arrive days late and must still be processed, so these jobs do not use watermarks.
"""
