"""Run every plan on a full data directory and compare it with a SQL or brute-force reference."""
