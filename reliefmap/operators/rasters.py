"""Per-file raster operators: decode, classify, trim, render, shape tile rows.

Each output row comes from one input row; nothing here shuffles. Decoding and
rendering run as Arrow-batched NumPy UDFs; classification and trimming are Spark
array expressions over the decoded grid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefmap.functions import grid, palette
from reliefmap.functions.raster import DEFAULT_SIDE, decode_heights, expected_length, render_png
from reliefmap.functions.raster import SERVICE_TABLE_SIDE as _S
from reliefmap.functions.raster import decoded_samples_sql as _decoded
from reliefmap.operators import locate


def with_heights(files: DataFrame, side: int = DEFAULT_SIDE) -> DataFrame:
    """Add ``heights``: exactly ``side**2`` decoded samples of ``content``."""
    return files.withColumn("heights", decode_heights(F.col("content"), side))


def is_complete(side: int = DEFAULT_SIDE):
    return F.col("length") == F.lit(expected_length(side))


def decode_elevations(files: DataFrame, side: int = DEFAULT_SIDE) -> DataFrame:
    """``path, heights, is_complete`` for every file, located or not."""
    return files.select(
        "path",
        decode_heights(F.col("content"), side).alias("heights"),
        (F.length("content") == F.lit(expected_length(side))).alias("is_complete"),
    )


def bands_of(heights) -> F.Column:
    """Band of every sample of a height array column."""
    return F.transform(heights, lambda h: palette.band_column(h).cast("tinyint"))


def classify_relief(files: DataFrame, side: int = DEFAULT_SIDE) -> DataFrame:
    """``path, bands, colours``: the relief band and packed colour of every sample."""
    bands = with_heights(files.select("path", "content"), side).select(
        "path", bands_of(F.col("heights")).alias("bands")
    )
    return bands.select(
        "path", "bands", F.transform("bands", lambda b: palette.colour_of_band(b)).alias("colours")
    )


def trim_heights(heights, side: int = DEFAULT_SIDE) -> F.Column:
    """Samples at rows and columns ``0..side-2`` of a ``side x side`` grid, row-major."""
    edge = side - 1
    return F.filter(
        heights,
        lambda h, i: (F.floor(i / F.lit(side)) < F.lit(edge)) & (i % F.lit(side) < F.lit(edge)),
    )


def trim_overlap(files: DataFrame, side: int = DEFAULT_SIDE) -> DataFrame:
    """``path, heights`` without the last row and column, ``(side-1)**2`` samples."""
    return with_heights(files.select("path", "content"), side).select(
        "path", trim_heights(F.col("heights"), side).alias("heights")
    )


def render_tiles(files: DataFrame, side: int = DEFAULT_SIDE) -> DataFrame:
    """``path, image``: every file rendered as an RGB PNG of ``side-1`` pixels square."""
    return files.select("path", render_png(F.col("content"), side).alias("image"))


def tile_rows(df: DataFrame, side: int = DEFAULT_SIDE, image: Column | None = None) -> DataFrame:
    """Shape addressed files (``zoom, x, y, content, path, modificationTime``) as tile rows.

    ``image`` draws the tile; by default it is coloured by relief band.
    """
    return df.select(
        "zoom",
        "x",
        "y",
        grid.row_key(F.col("x"), F.col("y")).alias("row_key"),
        grid.tile_key(F.col("x"), F.col("y"), F.col("zoom")).alias("tile_key"),
        (render_png(F.col("content"), side) if image is None else image).alias("image"),
        "path",
        "modificationTime",
    )


def tile_records(
    files: DataFrame, zoom: int = locate.DEFAULT_ZOOM, side: int = DEFAULT_SIDE
) -> DataFrame:
    """One storable tile row per located file (several per cell possible)."""
    addressed = locate.address_tiles(locate.located(locate.with_cell(files)), zoom)
    return tile_rows(addressed, side).select(
        "path", "modificationTime", "zoom", "x", "y", "row_key", "tile_key", "image"
    )


def raster_completeness(files: DataFrame, side: int = DEFAULT_SIDE) -> DataFrame:
    """Per file: full-grid flag, samples actually read and how many are no-data."""
    n = side * side
    read = F.least(F.floor(F.col("length") / 2), F.lit(n)).cast("bigint")
    decoded = with_heights(files.select("path", "length", "content"), side)
    return decoded.select(
        "path",
        "length",
        F.lit(expected_length(side)).cast("bigint").alias("expected_length"),
        is_complete(side).alias("is_complete"),
        read.alias("samples"),
        F.size(
            F.filter(F.slice("heights", 1, F.greatest(read, F.lit(1)).cast("int")),
                     lambda h: h == palette.NO_DATA)
        ).cast("bigint").alias("voids0"),
    ).select(
        "path", "length", "expected_length", "is_complete", "samples",
        F.when(F.col("samples") == 0, F.lit(0).cast("bigint")).otherwise(F.col("voids0")).alias("voids"),
    )


# DuckDB reference SQL over dem_files, for the service's raster side.

_BAND_SQL = (
    "CASE WHEN h > 250 THEN 9 WHEN h > 225 THEN 8 WHEN h > 200 THEN 7 WHEN h > 175 THEN 6 "
    "WHEN h > 150 THEN 5 WHEN h > 50 THEN 4 WHEN h > 25 THEN 3 WHEN h > 10 THEN 2 WHEN h > 5 THEN 1 ELSE 0 END"
)
SCANNED_FILES_SQL = "SELECT path, name, modificationTime, length, content FROM dem_files"

DECODED_ELEVATIONS_SQL = f"""WITH {_decoded(_S, "dem_files")}
SELECT path, heights, octet_length(content) = {2 * _S * _S} AS is_complete FROM height_lists
"""

CLASSIFIED_RELIEF_SQL = f"""WITH {_decoded(_S, "dem_files")},
banded AS (SELECT path, list_transform(heights, lambda h: CAST({_BAND_SQL} AS TINYINT)) AS bands FROM height_lists)
SELECT path, bands,
       list_transform(bands, lambda b: CAST([{", ".join(str(c) for c in palette.BAND_COLOURS_INT)}][b + 1] AS INTEGER)) AS colours
FROM banded
"""

TRIMMED_HEIGHTS_SQL = f"""WITH {_decoded(_S, "dem_files")}
SELECT path, list_filter(heights, lambda h, i: (i - 1) // {_S} < {_S - 1} AND (i - 1) % {_S} < {_S - 1}) AS heights
FROM height_lists
"""

RASTER_COMPLETENESS_SQL = f"""WITH {_decoded(_S, "dem_files")}
SELECT path, length, CAST({2 * _S * _S} AS BIGINT) AS expected_length, length = {2 * _S * _S} AS is_complete,
       CAST(least(length // 2, {_S * _S}) AS BIGINT) AS samples,
       CAST(len(list_filter(list_slice(hx, 1, least(length // 2, {_S * _S})), lambda v: v = '8000')) AS BIGINT) AS voids
FROM grid_lists
"""
