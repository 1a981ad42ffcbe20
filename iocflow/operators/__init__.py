"""Generic DataFrame operators with no threat-specific logic.

None of them sends a whole table, or all rows of one key, to a single task.
"""
