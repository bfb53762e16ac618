"""Terrain reports over the raster that defines each grid cell.

Each cell's winner (greatest ``(modificationTime, path)``) is chosen on metadata
and decoded once. Per-cell figures come from that one row, so they need no shuffle.
Distributions are counted inside the row too, and only counts leave it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reliefmap.functions import grid, palette
from reliefmap.functions.raster import (
    DEFAULT_SIDE,
    SERVICE_TABLE_SIDE,
    band_counts,
    decoded_samples_sql,
    expected_length,
    height_counts,
)
from reliefmap.operators import locate, rasters

NO_DATA = palette.NO_DATA


def cell_grids(files: DataFrame, side: int = DEFAULT_SIDE) -> DataFrame:
    """``lat, lng, path, length, heights`` of every cell's winning raster."""
    winners = locate.winning_files(files.select("path", "name", "modificationTime", "length", "content"))
    return rasters.with_heights(winners, side).select("lat", "lng", "path", "length", "heights")


def _valid(heights):
    return F.filter(heights, lambda h: h != NO_DATA)


def _count(heights, pred) -> F.Column:
    return F.size(F.filter(heights, pred)).cast("bigint")


def _sum(heights) -> F.Column:
    return F.aggregate(heights, F.lit(0).cast("bigint"), lambda acc, h: acc + h.cast("bigint"))


def elevation_summary_per_cell(files: DataFrame, side: int = DEFAULT_SIDE) -> DataFrame:
    """Per cell: voids, min, max and mean of real heights, and samples above 5 m."""
    cells = cell_grids(files, side).withColumn("valid", _valid(F.col("heights")))
    n_valid = F.size("valid")
    return cells.select(
        "lat",
        "lng",
        "path",
        (F.lit(side * side) - n_valid).cast("bigint").alias("voids"),
        F.array_min("valid").cast("int").alias("min_h"),
        F.array_max("valid").cast("int").alias("max_h"),
        F.when(n_valid > 0, _sum(F.col("valid")) / n_valid).cast("double").alias("mean_h"),
        _count(F.col("heights"), lambda h: h > palette.BAND_UPPER_BOUNDS[0]).alias("land"),
    )


def void_share_per_cell(files: DataFrame, side: int = DEFAULT_SIDE) -> DataFrame:
    """Cells whose winner has no-data samples: how many and what share of the grid."""
    cells = cell_grids(files, side).withColumn(
        "voids", _count(F.col("heights"), lambda h: h == NO_DATA)
    )
    return cells.where(F.col("voids") > 0).select(
        "lat", "lng", "path", "voids", (F.col("voids") / F.lit(side * side)).cast("double").alias("void_share")
    )


def _winners(files: DataFrame) -> DataFrame:
    return locate.winning_files(files.select("path", "name", "modificationTime", "content"))


def band_pixels_per_cell(files: DataFrame, side: int = DEFAULT_SIDE) -> DataFrame:
    """Per cell and band 0-9 (zeros included): tile pixels of that band."""
    counts = F.posexplode(band_counts(F.col("content"), side)).alias("band", "pixels")
    return _winners(files).select("lat", "lng", counts)


def global_band_histogram(spark: SparkSession, files: DataFrame, side: int = DEFAULT_SIDE) -> DataFrame:
    """Per band 0-9 (zeros included): pixels over all tiles and their share."""
    per = band_pixels_per_cell(files, side).groupBy("band").agg(F.sum("pixels").alias("pixels"))
    bands = spark.range(palette.N_BANDS).select(F.col("id").cast("int").alias("band"))
    joined = bands.join(F.broadcast(per), "band", "left").select(
        "band", F.coalesce(F.col("pixels"), F.lit(0)).cast("bigint").alias("pixels")
    )
    total = F.sum("pixels").over(Window.partitionBy())
    return joined.withColumn("share", F.when(total > 0, F.col("pixels") / total).cast("double"))


def height_histogram(files: DataFrame, side: int = DEFAULT_SIDE, width: int = 100) -> DataFrame:
    """Real heights of all winners in ``width``-metre bins (``floor(h / width) * width``)."""
    counts = _winners(files).select(F.inline(height_counts(F.col("content"), side))).where(F.col("height") != NO_DATA)
    return counts.groupBy(
        (F.floor(F.col("height") / F.lit(width)) * F.lit(width)).cast("int").alias("bin_start")
    ).agg(F.sum("samples").alias("samples"))


def elevation_quantiles_per_cell(files: DataFrame, side: int = DEFAULT_SIDE) -> DataFrame:
    """Exact median and 90th percentile of each winner's real heights.

    The q-quantile is the ``ceil(q * n)``-th smallest value, read from the sorted
    array of the cell's own row; no shuffle. Cells without real heights give no row.
    A filter on them would run before winners are chosen, and decode and sort every file.
    """
    cells = cell_grids(files, side).withColumn("sorted", F.sort_array(_valid(F.col("heights"))))
    n = F.size("sorted")
    found = F.struct(
        n.cast("bigint").alias("n"),
        F.element_at("sorted", F.floor((n * 50 + 99) / 100).cast("int")).cast("int").alias("p50"),
        F.element_at("sorted", F.floor((n * 90 + 99) / 100).cast("int")).cast("int").alias("p90"),
    )
    return cells.select("lat", "lng", F.inline(F.when(n > 0, F.array(found))))


def approx_elevation_quantiles(files: DataFrame, side: int = DEFAULT_SIDE) -> DataFrame:
    """Median and 90th percentile height per cell, from counts of each whole metre.

    Counting the heights is cheaper than sorting all samples, and no rank is lost by it,
    because rasters store whole metres. No shuffle.
    """
    counts = F.filter(height_counts(F.col("content"), side), lambda c: c["height"] != NO_DATA)
    cells = _winners(files).select("lat", "lng", counts.alias("counts"))
    cells = cells.withColumn("n", F.aggregate("counts", F.lit(0).cast("bigint"), lambda n, c: n + c["samples"]))

    def at(share: float) -> F.Column:
        start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(None).cast("smallint").alias("height"))

        def step(acc, c):
            seen = acc["seen"] + c["samples"]
            reached = acc["height"].isNull() & (seen >= F.ceil(F.col("n") * F.lit(share)))
            return F.struct(seen.alias("seen"), F.when(reached, c["height"]).otherwise(acc["height"]).alias("height"))

        return F.aggregate("counts", start, step, lambda acc: acc["height"]).cast("int")

    return cells.where("n > 0").select("lat", "lng", "n", at(0.5).alias("p50"), at(0.9).alias("p90"))


def highest_cells(files: DataFrame, side: int = DEFAULT_SIDE, n: int = 10) -> DataFrame:
    """The ``n`` cells with the greatest real height, ties by lat then lng."""
    peaks = cell_grids(files, side).select(
        "lat", "lng", F.array_max(_valid(F.col("heights"))).cast("int").alias("max_h")
    ).where(F.col("max_h").isNotNull())
    order = [F.col("max_h").desc(), F.col("lat").asc(), F.col("lng").asc()]
    top = peaks.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "lat", "lng", "max_h"
    )


def latitude_summary(files: DataFrame, side: int = DEFAULT_SIDE) -> DataFrame:
    """Per latitude row of cells, plus a total row with null lat: cells, samples, mean, max."""
    cells = cell_grids(files, side).withColumn("valid", _valid(F.col("heights"))).select(
        "lat",
        F.size("valid").cast("bigint").alias("n"),
        _sum(F.col("valid")).alias("s"),
        F.array_max("valid").cast("int").alias("m"),
    )
    rolled = cells.rollup("lat").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("n").cast("bigint").alias("samples"),
        F.sum("s").alias("total"),
        F.max("m").cast("int").alias("max_h"),
    )
    return rolled.select(
        "lat",
        "cells",
        "samples",
        F.when(F.col("samples") > 0, F.col("total") / F.col("samples")).cast("double").alias("mean_h"),
        "max_h",
    )


def land_share_per_cell(files: DataFrame, side: int = DEFAULT_SIDE) -> DataFrame:
    """Per cell: share of tile pixels drawn as land (height above 5 m)."""
    pixels = F.lit((side - 1) ** 2)
    water = band_counts(F.col("content"), side)[palette.WATER_BAND]
    return _winners(files).select("lat", "lng", ((pixels - water) / pixels).alias("land_share"))


def _edges(files: DataFrame, side: int) -> DataFrame:
    """Four edges of each complete winner, keyed by the border they lie on.

    A border is named by the cell west or south of it and its direction from there.
    ``near`` holds that cell's samples, ``far`` its neighbour's; one of them is null.
    """
    cells = cell_grids(files, side).where(F.col("length") == F.lit(expected_length(side)))
    idx = F.sequence(F.lit(0), F.lit(side - 1))
    row = lambda r: F.slice("heights", side * r + 1, side)
    column = lambda c: F.transform(idx, lambda r: F.element_at("heights", r * side + c + 1))
    none = F.lit(None).cast("array<smallint>")

    def edge(lat, lng, direction, near, far):
        return F.struct(
            lat.alias("lat"), lng.alias("lng"), F.lit(direction).alias("direction"), near.alias("near"), far.alias("far")
        )

    lat, lng = F.col("lat"), F.col("lng")
    return cells.select(
        F.inline(
            F.array(
                edge(lat, lng, "east", column(side - 1), none),
                edge(lat, lng - 1, "east", none, column(0)),
                edge(lat, lng, "north", row(0), none),
                edge(lat - 1, lng, "north", none, row(side - 1)),
            )
        )
    )


def _compare(mine, theirs) -> F.Column:
    pairs = F.filter(
        F.arrays_zip(mine.alias("a"), theirs.alias("b")),
        lambda p: (p["a"] != NO_DATA) & (p["b"] != NO_DATA),
    )
    diffs = F.transform(pairs, lambda p: F.abs(p["a"].cast("int") - p["b"].cast("int")))
    return F.struct(
        F.size(diffs).cast("bigint").alias("compared"),
        F.size(F.filter(diffs, lambda d: d != 0)).cast("bigint").alias("mismatches"),
        F.coalesce(F.array_max(diffs), F.lit(0)).cast("int").alias("max_abs_diff"),
    )


def edge_seam_mismatches(files: DataFrame, side: int = DEFAULT_SIDE) -> DataFrame:
    """Shared edges of neighbouring complete winners that disagree, per pair and direction.

    ``east`` pairs a cell's last column with the first column of the cell one
    degree east (no wrap at 179); ``north`` pairs its top row with the bottom row
    of the cell one degree north. No-data positions are skipped. Each raster is decoded
    once, and only its edges, ``side`` samples each, cross the shuffle.
    """
    borders = _edges(files, side).groupBy("lat", "lng", "direction").agg(
        F.first("near", ignorenulls=True).alias("near"), F.first("far", ignorenulls=True).alias("far")
    )
    both = borders.where(F.col("near").isNotNull() & F.col("far").isNotNull())
    return both.select("lat", "lng", "direction", _compare(F.col("near"), F.col("far")).alias("c")).select(
        "lat", "lng", "direction", "c.*"
    )


# DuckDB reference SQL over dem_files, for the service's raster side.
_CELLS = f"""WITH {grid.LOCATED_FILES_SQL}, {decoded_samples_sql(SERVICE_TABLE_SIDE, "winner_files")}"""
_N = SERVICE_TABLE_SIDE * SERVICE_TABLE_SIDE
_T = SERVICE_TABLE_SIDE - 1
_TRIM = f"i // {SERVICE_TABLE_SIDE} < {_T} AND i % {SERVICE_TABLE_SIDE} < {_T}"
_BAND = (
    "CASE WHEN h > 250 THEN 9 WHEN h > 225 THEN 8 WHEN h > 200 THEN 7 WHEN h > 175 THEN 6 "
    "WHEN h > 150 THEN 5 WHEN h > 50 THEN 4 WHEN h > 25 THEN 3 WHEN h > 10 THEN 2 WHEN h > 5 THEN 1 ELSE 0 END"
)

ELEVATION_SUMMARY_PER_CELL_SQL = f"""{_CELLS}
SELECT lat, lng, path, CAST(count(*) FILTER (WHERE h = -32768) AS BIGINT) AS voids,
       CAST(min(h) FILTER (WHERE h <> -32768) AS INTEGER) AS min_h,
       CAST(max(h) FILTER (WHERE h <> -32768) AS INTEGER) AS max_h,
       avg(h) FILTER (WHERE h <> -32768) AS mean_h,
       CAST(count(*) FILTER (WHERE h > 5) AS BIGINT) AS land
FROM height_rows GROUP BY lat, lng, path
"""

VOID_SHARE_PER_CELL_SQL = f"""{_CELLS}
SELECT lat, lng, path, CAST(count(*) AS BIGINT) AS voids, count(*) / {_N}.0 AS void_share
FROM height_rows WHERE h = -32768 GROUP BY lat, lng, path
"""

_BAND_COUNTS = f"""{_CELLS},
counts AS (SELECT lat, lng, {_BAND} AS band, count(*) AS pixels FROM height_rows WHERE {_TRIM} GROUP BY 1, 2, 3),
cells AS (SELECT DISTINCT lat, lng FROM winner_files),
full_counts AS (
  SELECT c.lat, c.lng, CAST(b.band AS INTEGER) AS band, CAST(coalesce(n.pixels, 0) AS BIGINT) AS pixels
  FROM cells c CROSS JOIN range(10) b(band)
  LEFT JOIN counts n ON n.lat = c.lat AND n.lng = c.lng AND n.band = b.band)
"""

BAND_PIXELS_PER_CELL_SQL = f"""{_BAND_COUNTS}
SELECT lat, lng, band, pixels FROM full_counts
"""

GLOBAL_BAND_HISTOGRAM_SQL = f"""{_BAND_COUNTS},
totals AS (SELECT band, sum(pixels) AS pixels FROM full_counts GROUP BY band)
SELECT CAST(b.band AS INTEGER) AS band, CAST(coalesce(t.pixels, 0) AS BIGINT) AS pixels,
       CASE WHEN (SELECT sum(pixels) FROM totals) > 0
            THEN coalesce(t.pixels, 0) / (SELECT sum(pixels) FROM totals) END AS share
FROM range(10) b(band) LEFT JOIN totals t ON t.band = b.band
"""

HEIGHT_HISTOGRAM_SQL = f"""{_CELLS}
SELECT CAST(floor(h / 100) * 100 AS INTEGER) AS bin_start, CAST(count(*) AS BIGINT) AS samples
FROM height_rows WHERE h <> -32768 GROUP BY 1
"""

ELEVATION_QUANTILES_PER_CELL_SQL = f"""{_CELLS},
vals AS (SELECT lat, lng, list_sort(list(h)) AS l FROM height_rows WHERE h <> -32768 GROUP BY lat, lng)
SELECT lat, lng, CAST(len(l) AS BIGINT) AS n,
       CAST(l[CAST(ceil(len(l) * 0.5) AS BIGINT)] AS INTEGER) AS p50,
       CAST(l[(len(l) * 9 + 9) // 10] AS INTEGER) AS p90
FROM vals
"""

HIGHEST_CELLS_SQL = f"""{_CELLS},
peaks AS (SELECT lat, lng, CAST(max(h) AS INTEGER) AS max_h FROM height_rows WHERE h <> -32768 GROUP BY lat, lng)
SELECT CAST(row_number() OVER (ORDER BY max_h DESC, lat, lng) AS INTEGER) AS rank, lat, lng, max_h
FROM peaks ORDER BY max_h DESC, lat, lng LIMIT 10
"""

LATITUDE_SUMMARY_SQL = f"""{_CELLS},
per_cell AS (
  SELECT w.lat, w.lng, count(r.h) AS n, sum(r.h) AS s, max(r.h) AS m
  FROM winner_files w LEFT JOIN height_rows r ON r.path = w.path AND r.h <> -32768
  GROUP BY w.lat, w.lng)
SELECT lat, CAST(count(*) AS BIGINT) AS cells, CAST(sum(n) AS BIGINT) AS samples,
       CASE WHEN sum(n) > 0 THEN sum(s) / sum(n) END AS mean_h, CAST(max(m) AS INTEGER) AS max_h
FROM per_cell GROUP BY ROLLUP (lat)
"""

LAND_SHARE_PER_CELL_SQL = f"""{_CELLS}
SELECT lat, lng, count(*) FILTER (WHERE h > 5) / {_T * _T}.0 AS land_share
FROM height_rows WHERE {_TRIM} GROUP BY lat, lng
"""

EDGE_SEAM_MISMATCHES_SQL = f"""WITH {grid.LOCATED_FILES_SQL},
complete AS (SELECT * FROM winner_files WHERE length = {2 * _N}),
{decoded_samples_sql(SERVICE_TABLE_SIDE, "complete")},
edges AS (
  SELECT lat, lng, i // {SERVICE_TABLE_SIDE} AS r, i % {SERVICE_TABLE_SIDE} AS c, h FROM height_rows
  WHERE i // {SERVICE_TABLE_SIDE} IN (0, {_T}) OR i % {SERVICE_TABLE_SIDE} IN (0, {_T})),
pairs AS (
  SELECT a.lat, a.lng, 'east' AS direction, a.h AS ha, b.h AS hb
  FROM edges a JOIN edges b ON b.lat = a.lat AND b.lng = a.lng + 1 AND a.c = {_T} AND b.c = 0 AND b.r = a.r
  UNION ALL
  SELECT a.lat, a.lng, 'north', a.h, b.h
  FROM edges a JOIN edges b ON b.lat = a.lat + 1 AND b.lng = a.lng AND a.r = 0 AND b.r = {_T} AND b.c = a.c)
SELECT lat, lng, direction,
       CAST(count(*) FILTER (WHERE ha <> -32768 AND hb <> -32768) AS BIGINT) AS compared,
       CAST(count(*) FILTER (WHERE ha <> -32768 AND hb <> -32768 AND ha <> hb) AS BIGINT) AS mismatches,
       CAST(coalesce(max(abs(CAST(ha AS INTEGER) - hb)) FILTER (WHERE ha <> -32768 AND hb <> -32768), 0) AS INTEGER)
         AS max_abs_diff
FROM pairs GROUP BY 1, 2, 3
"""
