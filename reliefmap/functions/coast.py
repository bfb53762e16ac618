"""Telling sea from low land inside one raster: connected low pixels and their colours."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reliefmap.functions import palette, png
from reliefmap.functions.raster import DEFAULT_SIDE, decode_np, trimmed_np

SEA_LEVEL = 0
LOWEST_LAND_BAND = 1


def low_pixels(heights: np.ndarray) -> np.ndarray:
    """Pixels with data at or below sea level, which are sea if sea can reach them."""
    return (heights <= SEA_LEVEL) & (heights != palette.NO_DATA)


def label_np(mask: np.ndarray) -> np.ndarray:
    """Number of the connected part that each pixel of ``mask`` lies in, 0 outside.

    Pixels touch at their four sides. Each row is cut into runs, and runs that touch in
    neighbouring rows are merged until nothing changes. A part is numbered by its first run.
    """
    starts = mask.copy()
    starts[:, 1:] &= ~mask[:, :-1]
    run = np.where(mask, np.cumsum(starts).reshape(mask.shape), 0)
    touching = mask[:-1] & mask[1:]
    above, below = run[:-1][touching], run[1:][touching]
    part = np.arange(run.max(initial=0) + 1)
    while (part[above] != part[below]).any():
        a, b = part[above], part[below]
        np.minimum.at(part, np.maximum(a, b), np.minimum(a, b))
        while (part[part] != part).any():
            part = part[part]
    return part[run].astype(np.int32)


def _low_parts(content, side: int) -> tuple[np.ndarray, np.ndarray]:
    heights = trimmed_np(decode_np(content, side), side)
    return heights, label_np(low_pixels(heights))


def border_parts(content: Column, side: int = DEFAULT_SIDE) -> Column:
    """``array<array<int>>``: parts of low pixels along the north, south, west and east border."""

    @F.arrow_udf("array<array<int>>")
    def _borders(blobs: pa.Array) -> pa.Array:
        out = []
        for blob in blobs:
            part = _low_parts(blob.as_py(), side)[1]
            out.append([part[0], part[-1], part[:, 0], part[:, -1]])
        return pa.array(out, pa.list_(pa.list_(pa.int32())))

    return _borders(content)


def render_coast(content: Column, sea_parts: Column, side: int = DEFAULT_SIDE) -> Column:
    """``struct<sea, low_land, image>``: pixel counts and the tile, given the parts that are sea.

    Land up to the first band's bound that sea can't reach gets the lowest land colour instead
    of the water colour. No-data pixels stay water.
    """

    @F.arrow_udf("struct<sea:bigint,low_land:bigint,image:binary>")
    def _render(blobs: pa.Array, parts: pa.Array) -> pa.Array:
        rows = []
        for blob, reached in zip(blobs, parts):
            heights, part = _low_parts(blob.as_py(), side)
            sea = np.isin(part, reached.as_py() or []) & (part > 0)
            bands = palette.bands_np(heights)
            low_land = (bands == palette.WATER_BAND) & (heights != palette.NO_DATA) & ~sea
            bands[low_land] = LOWEST_LAND_BAND
            rows.append({"sea": int(sea.sum()), "low_land": int(low_land.sum()), "image": png.encode_rgb(palette.BAND_RGB_NP[bands])})
        return pa.array(rows, pa.struct({"sea": pa.int64(), "low_land": pa.int64(), "image": pa.binary()}))

    return _render(content, sea_parts)
