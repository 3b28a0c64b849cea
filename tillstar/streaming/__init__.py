"""Structured Streaming jobs that update tables incrementally.

The jobs use no watermarks: late events are always processed, and duplicates are detected no matter
when they arrive. Results are independent of batch boundaries, arrival order and restarts.
"""
