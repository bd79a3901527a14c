"""Spark jobs for processing satellite scenes, from catalog search to training patches."""

__version__ = "0.1.0"
