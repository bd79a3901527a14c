"""Readers and writers: tables, catalog pages, provider services, archives and GeoTIFF files."""
