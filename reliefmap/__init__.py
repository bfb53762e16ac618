"""reliefmap: elevation rasters to coloured map tiles, and tile serving, as Spark jobs.

The library turns a folder of one-degree elevation rasters (headerless big-endian
int16 height grids) into a keyed table of RGB PNG tiles, keeps that table up to date
as new rasters arrive, answers whole request logs against it, and reports on the
rasters, the tile table and the request log.

Every operator is a plain ``DataFrame -> DataFrame`` function that chains with
``DataFrame.transform``; jobs that write take their destinations as arguments.
"""

__version__ = "0.1.0"
