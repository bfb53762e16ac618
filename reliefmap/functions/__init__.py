"""Column expressions and vectorised per-raster helpers."""
