"""Brute-force, single-process reference implementations that share no code with the library."""
