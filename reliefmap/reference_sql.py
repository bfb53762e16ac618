"""DuckDB reference SQL of the named jobs over the service tables.

Each statement reads the tables as views named ``dem_files``, ``tile_store`` and
``tile_requests`` and states what its job returns, written independently of the
Spark code, so the two can be compared. Jobs whose output is PNG bytes, an
estimate, or a model have no statement here; their tests check decoded pixels,
error bounds or held-out accuracy instead.
"""

from reliefmap.functions.raster import SERVICE_TABLE_SIDE
from reliefmap.operators import deliveries, locate, lookup, rasters, regions, request_log, terrain, tile_store
from reliefmap.plans.serving import default_tile

# Responses to routed misses carry this image in the reference statements.
DEFAULT_IMAGE = default_tile(SERVICE_TABLE_SIDE)
SERVED_REQUESTS_SQL = lookup.served_requests_sql(DEFAULT_IMAGE)

QUERIES: dict[str, str] = {
    "scan_rasters": rasters.SCANNED_FILES_SQL,
    "georeference_rasters": locate.GEOREFERENCED_FILES_SQL,
    "validate_raster_names": locate.VALIDATED_NAMES_SQL,
    "drop_unlocatable_rasters": locate.LOCATED_FILES_SQL,
    "decode_elevations": rasters.DECODED_ELEVATIONS_SQL,
    "classify_relief": rasters.CLASSIFIED_RELIEF_SQL,
    "trim_overlap": rasters.TRIMMED_HEIGHTS_SQL,
    "address_tiles": locate.ADDRESSED_FILES_SQL,
    "latest_raster_per_cell": locate.LATEST_RASTER_PER_CELL_SQL,
    "raster_completeness": rasters.RASTER_COMPLETENESS_SQL,
    "quarantine_raster_files": deliveries.QUARANTINED_FILES_SQL,
    "repeated_cell_deliveries": deliveries.REPEATED_CELL_DELIVERIES_SQL,
    "identical_content_files": deliveries.IDENTICAL_CONTENT_FILES_SQL,
    "delivery_day_summary": deliveries.DELIVERY_DAY_SUMMARY_SQL,
    "coverage_blocks": deliveries.COVERAGE_BLOCKS_SQL,
    "coverage_regions": regions.COVERAGE_REGIONS_SQL,
    "elevation_summary_per_cell": terrain.ELEVATION_SUMMARY_PER_CELL_SQL,
    "void_share_per_cell": terrain.VOID_SHARE_PER_CELL_SQL,
    "band_pixels_per_cell": terrain.BAND_PIXELS_PER_CELL_SQL,
    "global_band_histogram": terrain.GLOBAL_BAND_HISTOGRAM_SQL,
    "height_histogram": terrain.HEIGHT_HISTOGRAM_SQL,
    "elevation_quantiles_per_cell": terrain.ELEVATION_QUANTILES_PER_CELL_SQL,
    "highest_cells": terrain.HIGHEST_CELLS_SQL,
    "latitude_summary": terrain.LATITUDE_SUMMARY_SQL,
    "land_share_per_cell": terrain.LAND_SHARE_PER_CELL_SQL,
    "edge_seam_mismatches": terrain.EDGE_SEAM_MISMATCHES_SQL,
    "replace_tileset": "SELECT zoom, x, y, row_key, tile_key, image, path, modificationTime FROM tile_store",
    "stale_tiles": tile_store.STALE_TILES_SQL,
    "orphan_tiles": tile_store.ORPHAN_TILES_SQL,
    "tile_changes": tile_store.TILE_CHANGES_SQL,
    "tile_size_summary": tile_store.TILE_SIZE_SUMMARY_SQL,
    "check_tile_store": tile_store.CHECK_TILE_STORE_SQL,
    "decode_payloads": lookup.RAW_PAYLOADS_SQL,
    "parse_requests": lookup.PARSE_REQUESTS_SQL,
    "resolve_requests": lookup.RESOLVE_REQUESTS_SQL,
    "fetch_tiles": lookup.FETCH_TILES_SQL,
    "fill_missing_tiles": SERVED_REQUESTS_SQL,
    "serve_tile_requests": SERVED_REQUESTS_SQL,
    "stream_tile_responses": SERVED_REQUESTS_SQL,
    "request_outcome_counts": request_log.REQUEST_OUTCOME_COUNTS_SQL,
    "daily_hit_ratio": request_log.DAILY_HIT_RATIO_SQL,
    "top_requested_tiles": request_log.TOP_REQUESTED_TILES_SQL,
    "approx_heavy_tiles": request_log.HEAVY_TILES_SQL,
    "missing_tile_demand": request_log.MISSING_TILE_DEMAND_SQL,
    "malformed_requests": request_log.MALFORMED_REQUESTS_SQL,
    "requests_per_zoom": request_log.REQUESTS_PER_ZOOM_SQL,
    "daily_sessions": request_log.DAILY_SESSIONS_SQL,
    "session_summary": request_log.SESSION_SUMMARY_SQL,
    "dedupe_request_log": request_log.DEDUPED_LOG_SQL,
    "stream_dedupe_request_log": request_log.DEDUPED_LOG_SQL,
    "late_log_lines": request_log.LATE_LOG_LINES_SQL,
    "daily_served_bytes": request_log.daily_served_bytes_sql(len(DEFAULT_IMAGE)),
    "minute_load_percentiles": request_log.MINUTE_LOAD_PERCENTILES_SQL,
    "busiest_minute_per_day": request_log.BUSIEST_MINUTE_PER_DAY_SQL,
    "daily_top_tiles": request_log.DAILY_TOP_TILES_SQL,
    "cache_warm_list": request_log.CACHE_WARM_LIST_SQL,
    "request_heat_blocks": request_log.REQUEST_HEAT_BLOCKS_SQL,
    "split_visits": request_log.SPLIT_VISITS_SQL,
    "fixable_misses": tile_store.FIXABLE_MISSES_SQL,
    "zoom_coverage_gaps": tile_store.ZOOM_COVERAGE_GAPS_SQL,
    "rebuilt_hit_ratio": tile_store.REBUILT_HIT_RATIO_SQL,
    "nearest_stored_tile": tile_store.NEAREST_STORED_TILE_SQL,
}
