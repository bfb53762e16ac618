"""Standard web-map tiles from one-degree rasters, at every zoom a map viewer asks for."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefmap.functions.raster import DEFAULT_SIDE, decode_np
from reliefmap.functions.webmap import PATCH, draw_tile, patches
from reliefmap.operators import locate

ZOOMS = tuple(range(10))


def web_map_tiles(files: DataFrame, zooms: Sequence[int] = ZOOMS, side: int = DEFAULT_SIDE) -> DataFrame:
    """``zoom, x, y, image``: one tile for every web-map square with a pixel centre in a covered cell.

    A cell's winner (greatest ``(modificationTime, path)``) is decoded once and cut into the
    pixels it gives to each tile of each zoom. Only these pixels, a byte each, are shuffled.
    A tile gathers at most its own 65,536 pixels, even where one square covers the whole world.
    """
    zooms = list(zooms)
    names = [field.split()[0] for field in PATCH.split(", ")]
    types = [pa.binary() if name == "bands" else pa.int32() for name in names]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lat, lng, content in zip(*(column.to_pylist() for column in batch.columns)):
                heights = decode_np(content, side).reshape(side, side)
                for zoom in zooms:
                    rows = list(patches(heights, lat, lng, zoom))
                    if rows:
                        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
                        yield pa.RecordBatch.from_arrays(columns, names)

    winners = locate.winning_files(files.select("path", "name", "modificationTime", "content"))
    cells = winners.select("lat", "lng", "content")
    parts = F.collect_list(F.struct("top", "left", "width", "bands"))
    tiles = cells.mapInArrow(cut, PATCH).groupBy("zoom", "x", "y").agg(parts.alias("parts"))
    return tiles.select("zoom", "x", "y", draw_tile(F.col("parts")).alias("image"))
