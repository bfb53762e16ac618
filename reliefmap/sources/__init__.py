"""Readers for raster files, tile tables and request logs, all with fixed schemas."""
