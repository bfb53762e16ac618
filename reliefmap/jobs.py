"""Named jobs over a folder of the tile service's tables.

The folder holds three Parquet tables: ``dem_files`` (one row per delivered
raster file), ``tile_store`` (the stored tile table) and ``tile_requests`` (the
request log). Every job here takes ``(spark, tables)`` and returns a DataFrame;
jobs that write put their output in a fresh folder under the session's
``spark.checkpoint.dir`` (a shared folder on a cluster) and return it read back.
Streaming jobs run their stream to the end of the available input first.
"""

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefmap.operators import (
    cache_curve,
    contours,
    deliveries,
    locate,
    lookup,
    misplaced,
    next_tile,
    rasters,
    regions,
    request_log,
    terrain,
    tile_store,
    voids,
    webmap,
)
from reliefmap.functions import grid
from reliefmap.functions.raster import SERVICE_TABLE_SIDE
from reliefmap.plans import serving, tileset
from reliefmap.sources.rasters import scan_rasters
from reliefmap.sources.requests import read_request_log
from reliefmap.sources.tiles import read_tiles
from reliefmap.streaming import requests as stream_requests
from reliefmap.streaming import tileset as stream_tileset

TABLE_SIDE = SERVICE_TABLE_SIDE
ZOOM = locate.DEFAULT_ZOOM

DEM_FILES = "dem_files.parquet"
TILE_STORE = "tile_store.parquet"
TILE_REQUESTS = "tile_requests.parquet"


def _path(tables: str, name: str) -> str:
    return os.path.join(tables, name)


def dem_files(spark: SparkSession, tables: str) -> DataFrame:
    return scan_rasters(spark, _path(tables, DEM_FILES))


def tile_table(spark: SparkSession, tables: str) -> DataFrame:
    return read_tiles(spark, _path(tables, TILE_STORE))


def request_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_request_log(spark, _path(tables, TILE_REQUESTS))


def _arriving(tables: str, name: str) -> str:
    """Where a stream reads a table that is one Parquet file or a folder of them.

    Spark's file streams take a single file only through a pattern, so this is one that
    matches just the table's own path.
    """
    return _path(tables, f"{name[:-1]}[{name[-1]}]")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, also set as the checkpoint folder.

    On a cluster the setting must name a shared folder. Only a local session
    without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
        root = tempfile.mkdtemp(prefix="reliefmap-work-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def output_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output, under ``spark.checkpoint.dir``."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/reliefmap-out/{name}-{uuid.uuid4().hex}"


# Raster files ----------------------------------------------------------------


def scan_rasters_job(spark: SparkSession, tables: str, glob: str | None = None) -> DataFrame:
    return scan_rasters(spark, _path(tables, DEM_FILES), glob)


def georeference_rasters(spark: SparkSession, tables: str) -> DataFrame:
    return locate.georeference(dem_files(spark, tables))


def validate_raster_names(spark: SparkSession, tables: str) -> DataFrame:
    return locate.validate_names(dem_files(spark, tables))


def drop_unlocatable_rasters(spark: SparkSession, tables: str) -> DataFrame:
    return locate.drop_unlocatable(dem_files(spark, tables))


def decode_elevations(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    return rasters.decode_elevations(dem_files(spark, tables), side)


def classify_relief(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    return rasters.classify_relief(dem_files(spark, tables), side)


def trim_overlap(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    return rasters.trim_overlap(dem_files(spark, tables), side)


def render_tiles(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    return rasters.render_tiles(dem_files(spark, tables), side)


def address_tiles(spark: SparkSession, tables: str, zoom: int = ZOOM) -> DataFrame:
    return locate.address_located(dem_files(spark, tables), zoom)


def tile_records(spark: SparkSession, tables: str, zoom: int = ZOOM, side: int = TABLE_SIDE) -> DataFrame:
    return rasters.tile_records(dem_files(spark, tables), zoom, side)


def latest_raster_per_cell(spark: SparkSession, tables: str) -> DataFrame:
    return locate.latest_per_cell(dem_files(spark, tables))


def raster_completeness(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    return rasters.raster_completeness(dem_files(spark, tables), side)


def quarantine_raster_files(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    """Write rejected files (no content) to a quarantine table and return it."""
    rejected = deliveries.quarantine_raster_files(dem_files(spark, tables), side)
    dst = output_folder(spark, "quarantine")
    rejected.write.mode("errorifexists").parquet(dst)
    return spark.read.schema(rejected.schema).parquet(dst)


def repeated_cell_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    return deliveries.repeated_cell_deliveries(dem_files(spark, tables))


def identical_content_files(spark: SparkSession, tables: str) -> DataFrame:
    return deliveries.identical_content_files(dem_files(spark, tables))


def delivery_day_summary(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    return deliveries.delivery_day_summary(dem_files(spark, tables), side)


def coverage_blocks(spark: SparkSession, tables: str) -> DataFrame:
    return deliveries.coverage_blocks(dem_files(spark, tables))


def coverage_regions(spark: SparkSession, tables: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return regions.coverage_regions(dem_files(spark, tables))


# Terrain ---------------------------------------------------------------------


def elevation_summary_per_cell(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    return terrain.elevation_summary_per_cell(dem_files(spark, tables), side)


def void_share_per_cell(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    return terrain.void_share_per_cell(dem_files(spark, tables), side)


def band_pixels_per_cell(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    return terrain.band_pixels_per_cell(dem_files(spark, tables), side)


def global_band_histogram(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    return terrain.global_band_histogram(spark, dem_files(spark, tables), side)


def height_histogram(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    return terrain.height_histogram(dem_files(spark, tables), side)


def elevation_quantiles_per_cell(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    return terrain.elevation_quantiles_per_cell(dem_files(spark, tables), side)


def approx_elevation_quantiles(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    return terrain.approx_elevation_quantiles(dem_files(spark, tables), side)


def highest_cells(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    return terrain.highest_cells(dem_files(spark, tables), side)


def latitude_summary(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    return terrain.latitude_summary(dem_files(spark, tables), side)


def land_share_per_cell(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    return terrain.land_share_per_cell(dem_files(spark, tables), side)


def edge_seam_mismatches(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    return terrain.edge_seam_mismatches(dem_files(spark, tables), side)


def contour_lines(spark: SparkSession, tables: str, interval: int = 100, side: int = TABLE_SIDE) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return contours.contour_lines(dem_files(spark, tables), interval, side)


def misplaced_rasters(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return misplaced.misplaced_rasters(dem_files(spark, tables), side)


# Tile table ------------------------------------------------------------------


def build_tileset(spark: SparkSession, tables: str, zoom: int = ZOOM, side: int = TABLE_SIDE,
                  on_invalid: str = "drop") -> DataFrame:
    """Build a new tile table from dem_files (skipping unlocatable names) and read it back."""
    dst = output_folder(spark, "tileset")
    return tileset.build_tileset(spark, dem_files(spark, tables), dst, zoom, side, on_invalid)


def update_tileset(spark: SparkSession, tables: str, zoom: int = ZOOM, side: int = TABLE_SIDE) -> DataFrame:
    """Merge tiles built from dem_files into tile_store, written to a new table."""
    dst = output_folder(spark, "tileset")
    return tileset.update_tileset(spark, _path(tables, TILE_STORE), dem_files(spark, tables), dst, zoom, side)


def replace_tileset(spark: SparkSession, tables: str) -> DataFrame:
    """Write tile_store as a full refresh of a new table and read it back."""
    dst = output_folder(spark, "tileset")
    tileset.replace_tileset(tile_table(spark, tables), dst)
    return read_tiles(spark, dst)


def build_shaded_tiles(spark: SparkSession, tables: str, zoom: int = ZOOM, side: int = TABLE_SIDE) -> DataFrame:
    """Build a tile table with hill shading and return each cell's image."""
    dst = output_folder(spark, "shaded-tiles")
    tiles = tileset.build_shaded_tiles(spark, dem_files(spark, tables), dst, zoom, side)
    return tiles.select(grid.lat_of_y(F.col("y")).alias("lat"), grid.lng_of_x(F.col("x")).alias("lng"), "image")


def sea_and_low_land(spark: SparkSession, tables: str, zoom: int = ZOOM, side: int = TABLE_SIDE) -> DataFrame:
    """Build a tile table that tells low land from sea; return images and pixel counts by cell."""
    dst = output_folder(spark, "coast-tiles")
    tiles = tileset.build_coast_tiles(spark, dem_files(spark, tables), dst, zoom, side)
    cell = grid.lat_of_y(F.col("y")).alias("lat"), grid.lng_of_x(F.col("x")).alias("lng")
    return tiles.select(*cell, "sea", "low_land", "image")


def build_web_map_tiles(spark: SparkSession, tables: str, zooms: Sequence[int] = webmap.ZOOMS,
                        side: int = TABLE_SIDE) -> DataFrame:
    """Build the web map's squares at every zoom into a new table and read it back."""
    return tileset.build_web_map_tiles(spark, dem_files(spark, tables), output_folder(spark, "web-map"), zooms, side)


def patch_raster_voids(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return voids.patch_raster_voids(dem_files(spark, tables), side)


def publish_tileset(spark: SparkSession, tables: str, zoom: int = ZOOM, side: int = TABLE_SIDE) -> DataFrame:
    """Publish dem_files month by month into a live table that starts as a copy of tile_store."""
    live = output_folder(spark, "live-tiles")
    tileset.replace_tileset(tile_table(spark, tables), live)
    return tileset.publish_months(spark, dem_files(spark, tables), live, zoom, side)


def stale_tiles(spark: SparkSession, tables: str) -> DataFrame:
    return tile_store.stale_tiles(tile_table(spark, tables), dem_files(spark, tables))


def orphan_tiles(spark: SparkSession, tables: str) -> DataFrame:
    return tile_store.orphan_tiles(tile_table(spark, tables), dem_files(spark, tables))


def tile_changes(spark: SparkSession, tables: str) -> DataFrame:
    return tile_store.tile_changes(tile_table(spark, tables), dem_files(spark, tables))


def stored_tile_band_pixels(spark: SparkSession, tables: str) -> DataFrame:
    return tile_store.stored_tile_band_pixels(tile_table(spark, tables))


def tile_size_summary(spark: SparkSession, tables: str) -> DataFrame:
    return tile_store.tile_size_summary(tile_table(spark, tables))


def check_tile_store(spark: SparkSession, tables: str) -> DataFrame:
    return tile_store.check_tile_store(tile_table(spark, tables))


def changed_pixels_per_tile(spark: SparkSession, tables: str, side: int = TABLE_SIDE) -> DataFrame:
    return tile_store.changed_pixels_per_tile(tile_table(spark, tables), dem_files(spark, tables), side)


def decode_payloads(spark: SparkSession, tables: str, encoding: str = "raw") -> DataFrame:
    return lookup.decode_payloads(tile_table(spark, tables), encoding)


# Serving ---------------------------------------------------------------------


def parse_requests(spark: SparkSession, tables: str) -> DataFrame:
    return lookup.parse_requests(request_lines(spark, tables))


def resolve_requests(spark: SparkSession, tables: str) -> DataFrame:
    return lookup.resolve_requests(request_lines(spark, tables))


def fetch_tiles(spark: SparkSession, tables: str) -> DataFrame:
    return lookup.fetch_tiles(request_lines(spark, tables), tile_table(spark, tables))


def fill_missing_tiles(spark: SparkSession, tables: str, default_image: bytes | None = None) -> DataFrame:
    image = serving.default_tile(TABLE_SIDE) if default_image is None else default_image
    keyed = lookup.with_key(request_lines(spark, tables).select("request_id", "request_path"))
    return lookup.fill_missing_tiles(lookup.fetch_images(keyed, tile_table(spark, tables)), image)


def serve_tile_requests(spark: SparkSession, tables: str, default_image: bytes | None = None) -> DataFrame:
    image = serving.default_tile(TABLE_SIDE) if default_image is None else default_image
    return serving.serve_tile_requests(request_lines(spark, tables), tile_table(spark, tables), image)


# Request log -------------------------------------------------------------------


def request_outcome_counts(spark: SparkSession, tables: str) -> DataFrame:
    return request_log.request_outcome_counts(request_lines(spark, tables), tile_table(spark, tables))


def daily_hit_ratio(spark: SparkSession, tables: str) -> DataFrame:
    return request_log.daily_hit_ratio(request_lines(spark, tables), tile_table(spark, tables))


def top_requested_tiles(spark: SparkSession, tables: str) -> DataFrame:
    return request_log.top_requested_tiles(request_lines(spark, tables), tile_table(spark, tables))


def approx_heavy_tiles(spark: SparkSession, tables: str) -> DataFrame:
    return request_log.approx_heavy_tiles(request_lines(spark, tables))


def missing_tile_demand(spark: SparkSession, tables: str) -> DataFrame:
    return request_log.missing_tile_demand(request_lines(spark, tables), tile_table(spark, tables))


def malformed_requests(spark: SparkSession, tables: str) -> DataFrame:
    return request_log.malformed_requests(request_lines(spark, tables))


def requests_per_zoom(spark: SparkSession, tables: str) -> DataFrame:
    return request_log.requests_per_zoom(request_lines(spark, tables), tile_table(spark, tables))


def daily_sessions(spark: SparkSession, tables: str) -> DataFrame:
    return request_log.daily_sessions(request_lines(spark, tables))


def approx_daily_sessions(spark: SparkSession, tables: str) -> DataFrame:
    return request_log.approx_daily_sessions(request_lines(spark, tables))


def session_summary(spark: SparkSession, tables: str) -> DataFrame:
    return request_log.session_summary(request_lines(spark, tables), tile_table(spark, tables))


def dedupe_request_log(spark: SparkSession, tables: str) -> DataFrame:
    """Write the log with one line per request_id as a new table and read it back."""
    cleaned = request_log.dedupe_request_log(request_lines(spark, tables))
    dst = output_folder(spark, "request-log")
    cleaned.write.mode("errorifexists").parquet(dst)
    return read_request_log(spark, dst)


def daily_served_bytes(spark: SparkSession, tables: str, default_image: bytes | None = None) -> DataFrame:
    image = serving.default_tile(TABLE_SIDE) if default_image is None else default_image
    return request_log.daily_served_bytes(request_lines(spark, tables), tile_table(spark, tables), len(image))


def late_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    return request_log.late_log_lines(request_lines(spark, tables))


def minute_load_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    return request_log.minute_load_percentiles(request_lines(spark, tables))


def busiest_minute_per_day(spark: SparkSession, tables: str) -> DataFrame:
    return request_log.busiest_minute_per_day(request_lines(spark, tables))


def daily_top_tiles(spark: SparkSession, tables: str) -> DataFrame:
    return request_log.daily_top_tiles(request_lines(spark, tables))


def cache_warm_list(spark: SparkSession, tables: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return request_log.cache_warm_list(request_lines(spark, tables), tile_table(spark, tables))


def tile_cache_curve(spark: SparkSession, tables: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return cache_curve.tile_cache_curve(request_lines(spark, tables), tile_table(spark, tables))


def request_heat_blocks(spark: SparkSession, tables: str) -> DataFrame:
    return request_log.request_heat_blocks(request_lines(spark, tables))


def approx_log_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return request_log.approx_log_delay_quantiles(request_lines(spark, tables))


def split_visits(spark: SparkSession, tables: str) -> DataFrame:
    return request_log.split_visits(request_lines(spark, tables))


def detect_scanner_sessions(spark: SparkSession, tables: str) -> DataFrame:
    return request_log.detect_scanner_sessions(request_lines(spark, tables))


def forecast_tile_demand(spark: SparkSession, tables: str) -> DataFrame:
    return request_log.forecast_tile_demand(request_lines(spark, tables))


def next_tile_forecast(spark: SparkSession, tables: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return next_tile.next_tile_forecast(request_lines(spark, tables))


def fixable_misses(spark: SparkSession, tables: str) -> DataFrame:
    return tile_store.fixable_misses(request_lines(spark, tables), tile_table(spark, tables), dem_files(spark, tables))


def zoom_coverage_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return tile_store.zoom_coverage_gaps(request_lines(spark, tables), tile_table(spark, tables), dem_files(spark, tables))


def rebuilt_hit_ratio(spark: SparkSession, tables: str) -> DataFrame:
    return tile_store.rebuilt_hit_ratio(request_lines(spark, tables), tile_table(spark, tables), dem_files(spark, tables))


def nearest_stored_tile(spark: SparkSession, tables: str) -> DataFrame:
    return tile_store.nearest_stored_tile(request_lines(spark, tables), tile_table(spark, tables))


# Streaming ---------------------------------------------------------------------


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_dedupe_request_log(spark: SparkSession, tables: str) -> DataFrame:
    """Stream tile_requests through the streaming dedupe and read the sink back."""
    out = output_folder(spark, "stream-dedupe")
    lines = stream_requests.request_stream(spark, _arriving(tables, TILE_REQUESTS))
    _await(stream_requests.stream_dedupe_request_log(lines, f"{out}/sink", f"{out}/checkpoint"))
    return read_request_log(spark, f"{out}/sink")


def stream_tile_responses(spark: SparkSession, tables: str, default_image: bytes | None = None) -> DataFrame:
    """Stream tile_requests through the streaming responder and read the sink back."""
    out = output_folder(spark, "stream-responses")
    lines = stream_requests.request_stream(spark, _arriving(tables, TILE_REQUESTS))
    image = serving.default_tile(TABLE_SIDE) if default_image is None else default_image
    _await(
        stream_requests.stream_tile_responses(
            lines, tile_table(spark, tables), f"{out}/sink", f"{out}/checkpoint", image
        )
    )
    schema = "request_id bigint, tile_key string, status string, content_type string, image binary"
    return spark.read.schema(schema).parquet(f"{out}/sink")


def stream_window_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Stream tile_requests through dedupe and live window counts; return final counts."""
    out = output_folder(spark, "stream-windows")
    lines = stream_requests.request_stream(spark, _arriving(tables, TILE_REQUESTS))
    _await(stream_requests.stream_dedupe_request_log(lines, f"{out}/deduped", f"{out}/dedupe-checkpoint"))
    deduped = stream_requests.request_stream(spark, f"{out}/deduped")
    _await(
        stream_requests.stream_window_outcomes(
            deduped, tile_table(spark, tables), f"{out}/windows", f"{out}/window-checkpoint"
        )
    )
    return stream_requests.final_window_outcomes(spark, f"{out}/windows")


def stream_tileset_build(spark: SparkSession, tables: str, zoom: int = ZOOM, side: int = TABLE_SIDE) -> DataFrame:
    """Stream dem_files into a live table that starts as a copy of tile_store, and read it."""
    out = output_folder(spark, "stream-tileset")
    tileset.replace_tileset(tile_table(spark, tables), f"{out}/tiles")
    files = stream_tileset.raster_stream(spark, _arriving(tables, DEM_FILES))
    _await(stream_tileset.stream_tileset_build(files, f"{out}/tiles", f"{out}/log", f"{out}/checkpoint", zoom, side))
    return read_tiles(spark, f"{out}/tiles")
