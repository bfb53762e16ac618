"""Placing raster files on the one-degree grid and choosing one file per cell.

All of this works on file metadata only (path, name, time); ``content`` is never
selected, so Parquet and ``binaryFile`` scans skip reading it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefmap.functions import grid

DEFAULT_ZOOM = 7


class UnlocatableRasterError(ValueError):
    """Raised when a build is asked to fail on a raster it cannot place."""


def with_cell(files: DataFrame) -> DataFrame:
    """Add signed ``lat`` and ``lng`` from ``name`` (null when unlocatable)."""
    cell = grid.cell_of_name(F.col("name"))
    return files.withColumns({"lat": cell["lat"], "lng": cell["lng"]})


def located(df: DataFrame) -> DataFrame:
    return df.where(F.col("lat").isNotNull())


def georeference(files: DataFrame) -> DataFrame:
    """``path, name, lat, lng, geo_key`` for every file; all null when unlocatable."""
    return with_cell(files).select(
        "path", "name", "lat", "lng", grid.geo_key(F.col("lat"), F.col("lng")).alias("geo_key")
    )


def drop_unlocatable(files: DataFrame) -> DataFrame:
    """Keep only located files, with their metadata and cell."""
    return located(with_cell(files)).select(
        "path", "name", "modificationTime", "length", "lat", "lng"
    )


def unlocatable_paths(files: DataFrame, limit: int = 5) -> list[str]:
    """Up to ``limit`` paths of files that cannot be placed (a bounded driver fetch)."""
    bad = with_cell(files.select("path", "name")).where(F.col("lat").isNull())
    return [r["path"] for r in bad.select("path").limit(limit).collect()]


def check_rasters(files: DataFrame, on_invalid: str = "fail") -> DataFrame:
    """Located files with their cell; ``on_invalid`` says what to do about the rest.

    ``"fail"`` runs a metadata-only check now and raises, naming unlocatable
    paths, before anything downstream can write. ``"drop"`` filters them out.
    """
    if on_invalid not in ("fail", "drop"):
        raise ValueError(f"on_invalid must be 'fail' or 'drop', not {on_invalid!r}")
    if on_invalid == "fail":
        bad = unlocatable_paths(files)
        if bad:
            raise UnlocatableRasterError(
                "raster files cannot be placed on the grid: " + ", ".join(map(str, bad))
            )
    return located(with_cell(files))


def validate_names(files: DataFrame) -> DataFrame:
    """``path, name, lat, lng`` of every file, failing when any is unlocatable."""
    return check_rasters(files, "fail").select("path", "name", "lat", "lng")


def address_tiles(df: DataFrame, zoom: int = DEFAULT_ZOOM) -> DataFrame:
    """Add ``zoom``, ``x = lng + 180`` and ``y = lat + 90``; zoom is only a label."""
    return df.withColumns(
        {
            "zoom": F.lit(zoom).cast("int"),
            "x": grid.x_of_lng(F.col("lng")),
            "y": grid.y_of_lat(F.col("lat")),
        }
    )


def address_located(files: DataFrame, zoom: int = DEFAULT_ZOOM) -> DataFrame:
    """``path, lat, lng, zoom, x, y`` of every located file."""
    return address_tiles(drop_unlocatable(files), zoom).select(
        "path", "lat", "lng", "zoom", "x", "y"
    )


def latest_per_cell(files: DataFrame) -> DataFrame:
    """One row per located cell: the file with greatest ``(modificationTime, path)``.

    Columns ``lat, lng, path, modificationTime, candidates``. The aggregation
    is a ``max`` over a struct, so it combines map-side before the shuffle and a
    cell delivered very often costs no more than one delivered once.
    """
    cells = located(with_cell(files.select("path", "name", "modificationTime")))
    return cells.groupBy("lat", "lng").agg(
        F.max(F.struct("modificationTime", "path")).alias("w"),
        F.count(F.lit(1)).alias("candidates"),
    ).select(
        "lat",
        "lng",
        F.col("w.path").alias("path"),
        F.col("w.modificationTime").alias("modificationTime"),
        "candidates",
    )


def winning_files(files: DataFrame) -> DataFrame:
    """The winning file of each cell with its content, plus ``lat`` and ``lng``.

    Winners are chosen on metadata alone; their paths then select the rows to
    read. There is at most one winner per grid cell (64,800 per zoom), a bound
    set by the grid and not by the data, so the winner list is broadcast and the
    content column never crosses a shuffle.
    """
    winners = latest_per_cell(files).select("path", "lat", "lng")
    return files.join(F.broadcast(winners), "path", "inner")


# DuckDB reference SQL over dem_files.
GEOREFERENCED_FILES_SQL = f"""WITH {grid.LOCATED_FILES_SQL}
SELECT path, name, lat, lng, CAST(lat AS VARCHAR) || ',' || CAST(lng AS VARCHAR) AS geo_key FROM located_files
"""

VALIDATED_NAMES_SQL = f"""WITH {grid.LOCATED_FILES_SQL}
SELECT path, name, lat, lng FROM located_files
WHERE CASE WHEN (SELECT count(*) FROM located_files WHERE lat IS NULL) > 0
           THEN error('raster files cannot be placed on the grid') ELSE true END
"""

LOCATED_FILES_SQL = f"""WITH {grid.LOCATED_FILES_SQL}
SELECT path, name, modificationTime, length, lat, lng FROM located_files WHERE lat IS NOT NULL
"""

ADDRESSED_FILES_SQL = f"""WITH {grid.LOCATED_FILES_SQL}
SELECT path, lat, lng, 7 AS zoom, lng + 180 AS x, lat + 90 AS y FROM located_files WHERE lat IS NOT NULL
"""

LATEST_RASTER_PER_CELL_SQL = f"""WITH {grid.LOCATED_FILES_SQL}
SELECT lat, lng, path, modificationTime, CAST(candidates AS BIGINT) AS candidates FROM winner_files
"""
