"""Terrain heights at points of a coordinate list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefmap.functions import palette
from reliefmap.functions.raster import DEFAULT_SIDE, decode_np
from reliefmap.operators import locate

POINTS_PER_DECODE = 200_000


def interpolate(heights: np.ndarray, down: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Bilinear heights at positions ``down`` and ``right`` (0 to 1) of a square grid, NaN at no-data."""
    steps = len(heights) - 1
    row, column = down * steps, right * steps
    r, c = (np.minimum(position.astype(int), steps - 1) for position in (row, column))
    a, b = row - r, column - c
    corners = [heights[r, c], heights[r, c + 1], heights[r + 1, c], heights[r + 1, c + 1]]
    weights = [(1 - a) * (1 - b), (1 - a) * b, a * (1 - b), a * b]
    mean = sum(weight * corner.astype(float) for weight, corner in zip(weights, corners))
    return np.where(np.any([corner == palette.NO_DATA for corner in corners], axis=0), np.nan, mean)


def _heights_at(content: Column, down: Column, right: Column, side: int) -> Column:
    @F.arrow_udf("array<double>")
    def _read(blobs: pa.Array, downs: pa.Array, rights: pa.Array) -> pa.Array:
        out = []
        for blob, d, r in zip(blobs, downs, rights):
            if not blob.is_valid:
                out.append(None)
                continue
            heights = decode_np(blob.as_py(), side).reshape(side, side)
            found = interpolate(heights, d.values.to_numpy(), r.values.to_numpy())
            out.append(pa.array(found, mask=np.isnan(found)).to_pylist())
        return pa.array(out, pa.list_(pa.float64()))

    return _read(content, down, right)


def elevations_at_points(
    points: DataFrame, files: DataFrame, side: int = DEFAULT_SIDE, points_per_decode: int = POINTS_PER_DECODE
) -> DataFrame:
    """All columns of ``points`` and ``height``, interpolated between the four samples around each.

    ``points`` has ``latitude`` and ``longitude`` in degrees. A point reads the winner of its
    cell; the height is null without one, beside a no-data sample, and for coordinates that are
    null or off the grid. Latitude 90 and longitude 180 belong to no cell.

    Equal rows are looked up once. The points of a cell are dealt to groups of about
    ``points_per_decode``, and each group reads the raster once. A cell that many points ask for
    is thus spread over many tasks, and the rasters sent are few beside the points.
    """
    point = F.struct(*[F.col(f"`{c}`") for c in points.columns])
    placed = points.groupBy(point.alias("point")).agg(F.count(F.lit(1)).alias("copies"))
    placed = placed.withColumns({c: F.col(f"point.{c}") for c in ("latitude", "longitude")}).select(
        "point",
        "copies",
        F.floor("latitude").cast("int").alias("lat"),
        F.floor("longitude").cast("int").alias("lng"),
        (F.col("latitude") - F.floor("latitude")).cast("double").alias("up"),
        (F.col("longitude") - F.floor("longitude")).cast("double").alias("right"),
    )
    # At most one row per cell of the grid, once cells without a raster are gone.
    winners = locate.latest_per_cell(files)
    groups = (
        placed.groupBy("lat", "lng").count()
        .join(F.broadcast(winners.select("lat", "lng", "path")), ["lat", "lng"])
        .select("lat", "lng", "path", F.ceil(F.col("count") / points_per_decode).cast("int").alias("groups"))
    )
    # Other points keep their own group by hash: they need no raster.
    dealt = placed.join(F.broadcast(groups.drop("path")), ["lat", "lng"], "left")
    has_raster = F.col("groups").isNotNull()
    part = F.pmod(F.xxhash64("point"), F.col("groups")).cast("int")
    gathered = (
        dealt.where(has_raster).groupBy("lat", "lng", part.alias("part"))
        .agg(F.collect_list(F.struct("point", "copies", "up", "right")).alias("points"))
    )
    rasters = (
        files.select("path", "content").join(F.broadcast(groups), "path")
        .select("lat", "lng", "content", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"))
    )
    heights = _heights_at(
        F.col("content"), F.transform("points.up", lambda up: 1 - up), F.col("points.right"), side
    )
    read = gathered.join(rasters, ["lat", "lng", "part"]).select("points.point", "points.copies", heights.alias("height"))
    found = read.select(F.inline(F.arrays_zip("point", "copies", "height")))
    without = dealt.where(~has_raster).select("point", "copies", F.lit(None).cast("double").alias("height"))
    again = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return found.unionByName(without).select("point", "height", again).select("point.*", "height")
