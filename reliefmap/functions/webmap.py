"""Web-map squares: which pixels of the standard tiling fall in a one-degree cell, and drawing them.

At zoom ``z`` the world is ``2**z`` squares wide and high, each ``TILE`` pixels square, in the
spherical Mercator projection. ``x`` runs east from longitude -180 and ``y`` south from about
latitude 85.05.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reliefmap.functions import palette, png

TILE = 256

PATCH = "zoom int, x int, y int, top int, left int, width int, bands binary"


def _columns_in(lng: int, zoom: int) -> tuple[np.ndarray, np.ndarray]:
    """World pixel columns whose centres have a longitude in ``[lng, lng + 1)``, and that longitude."""
    size = TILE << zoom
    first = int((lng + 180) / 360 * size) - 1
    column = np.arange(max(0, first), min(size, first + size // 360 + 4))
    longitude = 360 * (column + 0.5) / size - 180
    inside = np.floor(longitude) == lng
    return column[inside], longitude[inside]


def _rows_in(lat: int, zoom: int) -> tuple[np.ndarray, np.ndarray]:
    """World pixel rows whose centres have a latitude in ``[lat, lat + 1)``, and that latitude."""
    size = TILE << zoom
    edge = lambda degrees: (1 - np.arcsinh(np.tan(np.radians(degrees))) / np.pi) / 2 * size
    row = np.arange(max(0, int(max(0, edge(lat + 1))) - 1), int(min(size, edge(lat) + 2)))
    latitude = np.degrees(np.arctan(np.sinh(np.pi * (1 - 2 * (row + 0.5) / size))))
    inside = np.floor(latitude) == lat
    return row[inside], latitude[inside]


def patches(heights: np.ndarray, lat: int, lng: int, zoom: int):
    """Rectangles of pixels that a cell gives to the tiles of a zoom, as rows of ``PATCH``.

    ``heights`` is the cell's square grid. Each pixel takes the height nearest to its centre.
    Every rectangle has at least one pixel, so a tile gets at most ``TILE**2`` of them.
    """
    steps = len(heights) - 1
    column, longitude = _columns_in(lng, zoom)
    row, latitude = _rows_in(lat, zoom)
    if not len(column) or not len(row):
        return
    nearest = lambda distance: np.floor(distance * steps + 0.5).astype(int)
    bands = palette.bands_np(heights[np.ix_(nearest(lat + 1 - latitude), nearest(longitude - lng))]).astype(np.uint8)
    for y in range(row[0] // TILE, row[-1] // TILE + 1):
        for x in range(column[0] // TILE, column[-1] // TILE + 1):
            r, c = row // TILE == y, column // TILE == x
            part = bands[np.ix_(r, c)]
            yield zoom, x, y, int(row[r][0] % TILE), int(column[c][0] % TILE), part.shape[1], part.tobytes()


def draw_tile(parts: Column) -> Column:
    """PNG of ``TILE`` pixels square from an array of patches; water where there is none."""

    @F.arrow_udf("binary")
    def _draw(tiles: pa.Array) -> pa.Array:
        images = []
        for tile in tiles:
            bands = np.full((TILE, TILE), palette.WATER_BAND, np.uint8)
            for part in tile.as_py():
                pixels = np.frombuffer(part["bands"], np.uint8).reshape(-1, part["width"])
                top, left = part["top"], part["left"]
                bands[top : top + len(pixels), left : left + part["width"]] = pixels
            images.append(png.encode_rgb(palette.BAND_RGB_NP[bands]))
        return pa.array(images, pa.binary())

    return _draw(parts)
