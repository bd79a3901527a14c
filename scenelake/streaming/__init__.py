"""Structured Streaming jobs that update tables as pages, log rows and blocks arrive.

None of them sets a watermark: scenes and blocks can arrive months late and must not be dropped.
"""
