"""Tile tables: full refresh, keyed upsert, build from rasters, merge or publish new deliveries.

A tile table is unique on ``(zoom, x, y)`` and read with ``read_tiles``. All jobs write through
``sources.published``, so a table changes in one step and readers never find it missing.
"""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefmap import schemas
from reliefmap.functions.raster import DEFAULT_SIDE
from reliefmap.functions import grid
from reliefmap.functions.coast import render_coast
from reliefmap.functions.shading import render_shaded_png
from reliefmap.functions.time import utc_day
from reliefmap.operators import coast, locate, rasters, webmap
from reliefmap.sources.published import KEY, publish, read_published
from reliefmap.sources.tiles import read_tiles


def _same_location(a: str, b: str) -> bool:
    return os.path.normpath(str(a).rstrip("/")) == os.path.normpath(str(b).rstrip("/"))


def replace_tileset(tiles: DataFrame, path: str) -> None:
    """Write ``tiles`` as the whole table at ``path``; no earlier tile of any zoom stays.

    An empty input leaves an empty table that reads with the fixed schema. A failed write
    leaves the earlier table as it was.
    """
    publish(tiles.select(*schemas.TILE_COLUMNS), path, whole=True)


def upsert_tiles(existing: DataFrame, incoming: DataFrame, incoming_unique: bool = False) -> DataFrame:
    """Existing tiles whose ``(zoom, x, y)`` has no incoming tile, plus the incoming winners.

    Among incoming tiles of one position the greatest ``(modificationTime, path)``
    wins, then the greatest image digest, and it replaces the existing tile whatever
    their times. Winners are chosen on metadata and digests; the existing table is
    filtered with an anti-join against the incoming keys. Spark broadcasts winners
    and keys only when their size in bytes is small.

    ``incoming_unique=True`` says the incoming tiles already hold one row per
    position at a single zoom, as built tiles do (one per grid cell, at most
    64,800 keys); they are then taken as they are and their keys broadcast.
    """
    if incoming_unique:
        keys = F.broadcast(incoming.select(*KEY))
        kept = existing.join(keys, KEY, "left_anti").select(*schemas.TILE_COLUMNS)
        return kept.unionByName(incoming.select(*schemas.TILE_COLUMNS))
    digest = F.xxhash64("image")
    meta = incoming.select(*KEY, "modificationTime", "path", digest.alias("digest"))
    winners = meta.groupBy(*KEY).agg(F.max(F.struct("modificationTime", "path", "digest")).alias("w"))
    winners = winners.select(
        *[F.col(k).alias("w_" + k) for k in KEY],
        F.col("w.modificationTime").alias("w_time"),
        F.col("w.path").alias("w_path"),
        F.col("w.digest").alias("w_digest"),
    )
    cond = [F.col(k) == F.col("w_" + k) for k in KEY] + [
        F.col("modificationTime").eqNullSafe(F.col("w_time")),
        F.col("path").eqNullSafe(F.col("w_path")),
        digest == F.col("w_digest"),
    ]
    # Rows that tie in all of these hold the same tile.
    chosen = incoming.join(winners, cond, "left_semi").select(*schemas.TILE_COLUMNS).dropDuplicates(KEY)
    keys = winners.select(*[F.col("w_" + k).alias(k) for k in KEY])
    kept = existing.join(keys, KEY, "left_anti").select(*schemas.TILE_COLUMNS)
    return kept.unionByName(chosen)


def built_tiles(
    files: DataFrame,
    zoom: int = locate.DEFAULT_ZOOM,
    side: int = DEFAULT_SIDE,
    on_invalid: str = "drop",
) -> DataFrame:
    """One tile per located cell, rendered from the cell's winning file.

    The winner is the file with greatest ``(modificationTime, path)``; only
    winners are rendered, so re-delivered cells cost one render each.
    """
    locate.check_rasters(files.select("path", "name"), on_invalid)
    chosen = locate.address_tiles(locate.winning_files(files), zoom)
    return rasters.tile_rows(chosen, side).select(*schemas.TILE_COLUMNS)


def build_tileset(
    spark: SparkSession,
    files: DataFrame,
    dst: str,
    zoom: int = locate.DEFAULT_ZOOM,
    side: int = DEFAULT_SIDE,
    on_invalid: str = "fail",
) -> DataFrame:
    """Build the tile table at ``dst`` from raster files, replacing what was there.

    Every name is checked (a metadata-only job) before the destination is
    touched; with ``on_invalid="fail"`` an unlocatable file stops the build and
    leaves the earlier table as it was. Returns the table read back.
    """
    tiles = built_tiles(files, zoom, side, on_invalid)
    replace_tileset(tiles, dst)
    return read_tiles(spark, dst)


def build_shaded_tiles(
    spark: SparkSession,
    files: DataFrame,
    dst: str,
    zoom: int = locate.DEFAULT_ZOOM,
    side: int = DEFAULT_SIDE,
) -> DataFrame:
    """Build the tile table at ``dst`` with hill shading (see ``functions.shading``).

    As ``build_tileset``, but unlocatable files are skipped. Returns the table read back.
    """
    chosen = locate.address_tiles(locate.winning_files(files), zoom)
    shaded = render_shaded_png(F.col("content"), F.col("lat"), side)
    replace_tileset(rasters.tile_rows(chosen, side, shaded), dst)
    return read_tiles(spark, dst)


def build_coast_tiles(
    spark: SparkSession,
    files: DataFrame,
    dst: str,
    zoom: int = locate.DEFAULT_ZOOM,
    side: int = DEFAULT_SIDE,
) -> DataFrame:
    """Build the tile table at ``dst`` with low land in a land colour where the sea can't reach it.

    Sea is every cell without a raster, and all pixels at or below sea level that join up with
    it, across cells. The table also has ``sea`` and ``low_land``, the pixels of each kind.
    Unlocatable files are skipped. Returns the table read back.
    """
    chosen = locate.address_tiles(locate.winning_files(files), zoom)
    parts = coast.sea_parts(files, side)
    drawn = chosen.join(parts, ["lat", "lng"], "left").withColumn(
        "drawn", render_coast(F.col("content"), F.col("sea_parts"), side)
    )
    keys = [grid.row_key(F.col("x"), F.col("y")), grid.tile_key(F.col("x"), F.col("y"), F.col("zoom"))]
    tiles = drawn.select(
        *KEY, keys[0].alias("row_key"), keys[1].alias("tile_key"), "drawn.image", "path", "modificationTime", "drawn.sea", "drawn.low_land"
    )
    publish(tiles, dst, whole=True)
    return read_published(spark, dst, tiles.schema)


def build_web_map_tiles(
    spark: SparkSession,
    files: DataFrame,
    dst: str,
    zooms: Sequence[int] = webmap.ZOOMS,
    side: int = DEFAULT_SIDE,
) -> DataFrame:
    """Build the table of standard web-map squares at ``dst``: ``zoom, x, y, image``.

    Here ``x`` and ``y`` count squares of the web-map tiling, ``y`` southward.
    """
    tiles = webmap.web_map_tiles(files, zooms, side)
    publish(tiles, dst, whole=True)
    return read_published(spark, dst, tiles.schema)


def update_tileset(
    spark: SparkSession,
    existing_path: str,
    files: DataFrame,
    dst: str,
    zoom: int = locate.DEFAULT_ZOOM,
    side: int = DEFAULT_SIDE,
) -> DataFrame:
    """Merge tiles built from ``files`` into the table at ``existing_path``, written to ``dst``.

    New tiles replace stored ones of the same ``(zoom, x, y)``, even later ones;
    other stored tiles stay unchanged; unlocatable files are skipped. ``dst``
    must be a new location: Spark cannot overwrite the table it is reading.
    """
    if _same_location(existing_path, dst):
        raise ValueError("update_tileset must write to a new location, not over its input")
    existing = read_tiles(spark, existing_path)
    merged = upsert_tiles(existing, built_tiles(files, zoom, side, "drop"), incoming_unique=True)
    replace_tileset(merged, dst)
    return read_tiles(spark, dst)


def merge_tiles(
    existing: DataFrame,
    files: DataFrame,
    zoom: int = locate.DEFAULT_ZOOM,
    side: int = DEFAULT_SIDE,
) -> DataFrame:
    """The merged table of ``update_tileset`` as a DataFrame, without writing it."""
    return upsert_tiles(existing, built_tiles(files, zoom, side, "drop"), incoming_unique=True)


def publish_months(
    spark: SparkSession,
    files: DataFrame,
    live: str,
    zoom: int = locate.DEFAULT_ZOOM,
    side: int = DEFAULT_SIDE,
) -> DataFrame:
    """Put each month's deliveries into the live table at ``live``, oldest month first.

    A month is the UTC calendar month of ``modificationTime``. In it each cell's located file
    with greatest ``(modificationTime, path)`` becomes a tile, which takes the place of a live
    tile of its cell whatever that one's time. Each month is one publication, so readers see
    none or all of it, and a run that fails keeps the months before. Running all months again
    ends in the same table.

    Returns one row per publication: ``month, added, replaced, live_tiles``.
    """
    month = F.trunc(utc_day(F.col("modificationTime")), "month")
    located = locate.located(locate.with_cell(files.select("name", "modificationTime")))
    months = sorted(r.month for r in located.select(month.alias("month")).distinct().collect())
    done = []
    for start in months:
        put = publish(built_tiles(files.where(month == F.lit(start)), zoom, side, "drop"), live)
        done.append((start, put.added, put.replaced, put.live_tiles))
    return spark.createDataFrame(done, "month date, added bigint, replaced bigint, live_tiles bigint")
