"""Hill shading: relief colours darkened where the land faces away from a light in the north-west."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reliefmap.functions import palette, png
from reliefmap.functions.raster import DEFAULT_SIDE, decode_np

METRES_PER_DEGREE = 111_320  # along a meridian


def shade_np(heights: np.ndarray, lat: int) -> np.ndarray:
    """Brightness, 0 to 1, of each square between four samples of a square grid.

    The light stands 45 degrees high. Flat land has brightness ``sqrt(1/2)``, and so have
    squares with a no-data corner. Columns lie closer together away from the equator.
    """
    north_south = METRES_PER_DEGREE / (len(heights) - 1)
    east_west = north_south * np.cos(np.radians(lat + 0.5))
    h = heights.astype(float)
    a, b, d, e = h[:-1, :-1], h[:-1, 1:], h[1:, :-1], h[1:, 1:]
    eastward = (b + e - a - d) / (2 * east_west)
    northward = (a + b - d - e) / (2 * north_south)
    light = (eastward / 2 - northward / 2 + np.sqrt(0.5)) / np.sqrt(1 + eastward**2 + northward**2)
    void = np.any([corner == palette.NO_DATA for corner in (a, b, d, e)], axis=0)
    return np.where(void, np.sqrt(0.5), np.maximum(0, light))


def render_shaded_png(content: Column, lat: Column, side: int = DEFAULT_SIDE) -> Column:
    """Shaded RGB PNG of ``side-1`` pixels square from raster ``content`` of a cell at ``lat``."""

    @F.arrow_udf("binary")
    def _render(blobs: pa.Array, lats: pa.Array) -> pa.Array:
        images = []
        for blob, south in zip(blobs, lats):
            heights = decode_np(blob.as_py(), side).reshape(side, side)
            rgb = palette.rgb_np(heights[:-1, :-1]) * shade_np(heights, south.as_py())[:, :, None]
            images.append(png.encode_rgb(np.rint(rgb).astype(np.uint8)))
        return pa.array(images, pa.binary())

    return _render(content, lat)
