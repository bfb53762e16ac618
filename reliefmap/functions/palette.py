"""Relief palette: height bands and their colours.

A height belongs to the first band whose upper bound it does not exceed; anything
above the last bound is the top band. Negative heights and the no-data value fall
in band 0, drawn in the water colour.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive upper bounds, in metres, of bands 0-8; band 9 is everything higher.
BAND_UPPER_BOUNDS = (5, 10, 25, 50, 150, 175, 200, 225, 250)

# Colour of bands 0-9 as RRGGBB.
BAND_COLOURS_HEX = (
    "08306B", "D9D6A3", "74C476", "41AB5D", "238B45",
    "00441B", "7F2704", "A63603", "FDAE6B", "FFF5EB",
)

N_BANDS = len(BAND_COLOURS_HEX)
WATER_BAND = 0
NO_DATA = -32768

BAND_COLOURS_INT = tuple(int(h, 16) for h in BAND_COLOURS_HEX)
BOUNDS_NP = np.asarray(BAND_UPPER_BOUNDS, dtype=np.int16)
# (band, 3) table of RGB bytes.
BAND_RGB_NP = np.asarray(
    [[(c >> 16) & 255, (c >> 8) & 255, c & 255] for c in BAND_COLOURS_INT],
    dtype=np.uint8,
)


def band_column(h: Column) -> Column:
    """Band 0-9 of a height column, as a JVM-side CASE expression."""
    expr = F.lit(N_BANDS - 1)
    for band in range(N_BANDS - 2, -1, -1):
        expr = F.when(h <= BAND_UPPER_BOUNDS[band], F.lit(band)).otherwise(expr)
    return expr


def colour_of_band(band: Column) -> Column:
    """Packed 0xRRGGBB integer of a band column."""
    return F.element_at(F.array(*[F.lit(c) for c in BAND_COLOURS_INT]), band + 1)


def bands_np(heights: np.ndarray) -> np.ndarray:
    """Band of every height in an int16 array (vectorised)."""
    return np.searchsorted(BOUNDS_NP, heights, side="left").astype(np.int8)


def rgb_np(heights: np.ndarray) -> np.ndarray:
    """RGB bytes of every height, shape heights.shape + (3,)."""
    return BAND_RGB_NP[bands_np(heights)]
