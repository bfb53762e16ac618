"""DataFrame -> DataFrame operators over raster files, tile tables and request logs."""
