"""Serving a whole request log against a tile table."""

from pyspark.sql import DataFrame

from reliefmap.functions import palette, png
from reliefmap.functions.raster import DEFAULT_SIDE
from reliefmap.operators import lookup

import numpy as np


def default_tile(side: int = DEFAULT_SIDE) -> bytes:
    """A solid water-coloured (band 0) PNG of ``side-1`` pixels square."""
    rgb = np.broadcast_to(palette.BAND_RGB_NP[palette.WATER_BAND], (side - 1, side - 1, 3))
    return png.encode_rgb(np.ascontiguousarray(rgb))


def serve_tile_requests(
    log: DataFrame, tiles: DataFrame, default_image: bytes | None = None
) -> DataFrame:
    """One response per request line: the stored tile, the default image, or nothing.

    Columns ``request_id, tile_key, status, content_type, image``. A malformed
    path never fails the job; it is answered as a fallback or not found.
    """
    image = default_tile() if default_image is None else default_image
    keyed = lookup.with_key(log.select("request_id", "request_path"))
    return lookup.fill_missing_tiles(lookup.fetch_images(keyed, tiles), image)
