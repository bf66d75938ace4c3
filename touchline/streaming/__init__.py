"""Structured Streaming jobs that update tables incrementally as data arrives.

No job uses a watermark, because corrections can arrive months late and must still be applied.
"""
