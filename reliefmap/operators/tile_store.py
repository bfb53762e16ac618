"""Audits of a stored tile table against itself, the deliveries and the request log.

Stored tiles are matched to cells by position (``lat = y - 90``, ``lng = x - 180``).
Per-cell winners carry metadata only and are at most one per grid cell, so they
are broadcast; stored images move only where pixels must be compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefmap.functions import grid, palette, png
from reliefmap.functions import requests as rq
from reliefmap.functions.raster import DEFAULT_SIDE, png_band_counts, png_differences, render_png
from reliefmap.operators import locate, lookup


def _with_cell(tiles: DataFrame) -> DataFrame:
    return tiles.withColumns({"lat": grid.lat_of_y(F.col("y")), "lng": grid.lng_of_x(F.col("x"))})


def _winners(files: DataFrame) -> DataFrame:
    return F.broadcast(
        locate.latest_per_cell(files).select(
            "lat", "lng", F.col("path").alias("new_path"), F.col("modificationTime").alias("new_time")
        )
    )


def stale_tiles(tiles: DataFrame, files: DataFrame, zoom: int = locate.DEFAULT_ZOOM) -> DataFrame:
    """Stored tiles at ``zoom`` whose cell has a newer winning raster (or no stored time)."""
    stored = _with_cell(tiles.where(F.col("zoom") == zoom).select("tile_key", "x", "y", "modificationTime"))
    pairs = stored.join(_winners(files), ["lat", "lng"])
    newer = F.col("modificationTime").isNull() | (F.col("new_time") > F.col("modificationTime"))
    return pairs.where(newer).select(
        "tile_key", F.col("modificationTime").alias("stored_time"), "new_path", "new_time"
    )


def orphan_tiles(tiles: DataFrame, files: DataFrame) -> DataFrame:
    """Stored tiles of any zoom whose cell has no located raster."""
    cells = F.broadcast(locate.located(locate.with_cell(files.select("name"))).select("lat", "lng").distinct())
    stored = _with_cell(tiles.select("tile_key", "zoom", "x", "y", "path"))
    return stored.join(cells, ["lat", "lng"], "left_anti").select("tile_key", "zoom", "x", "y", "path")


def tile_changes(tiles: DataFrame, files: DataFrame, zoom: int = locate.DEFAULT_ZOOM) -> DataFrame:
    """Per position stored or rebuilt: added, replaced or kept, with old and new paths."""
    stored = tiles.select("zoom", "x", "y", F.col("path").alias("old_path"), F.lit(True).alias("was"))
    new = locate.latest_per_cell(files).select(
        F.lit(zoom).cast("int").alias("zoom"),
        grid.x_of_lng(F.col("lng")).alias("x"),
        grid.y_of_lat(F.col("lat")).alias("y"),
        F.col("path").alias("new_path"),
    )
    both = stored.join(new, ["zoom", "x", "y"], "full_outer")
    change = (
        F.when(F.col("was").isNull(), F.lit("added"))
        .when(F.col("new_path").isNull(), F.lit("kept"))
        .otherwise(F.lit("replaced"))
    )
    return both.select("zoom", "x", "y", change.alias("change"), "old_path", "new_path")


def stored_tile_band_pixels(tiles: DataFrame) -> DataFrame:
    """Per stored tile and relief colour present: pixels (other colours are band -1).

    An image that does not decode as a PNG gives one row with a null band and 0.
    """
    return tiles.select("tile_key", F.inline(png_band_counts(F.col("image"))))


def tile_size_summary(tiles: DataFrame) -> DataFrame:
    """Per zoom: tiles, total, least, greatest and mean image bytes."""
    sized = tiles.select("zoom", F.length("image").cast("bigint").alias("n"))
    return sized.groupBy("zoom").agg(
        F.count(F.lit(1)).alias("tiles"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("bytes"),
        F.min("n").alias("min_bytes"),
        F.max("n").alias("max_bytes"),
        (F.coalesce(F.sum("n"), F.lit(0)) / F.count(F.lit(1))).cast("double").alias("mean_bytes"),
    )


def check_tile_store(tiles: DataFrame) -> DataFrame:
    """Rows breaking a rule, with the first broken one.

    Rules, in order: ``duplicate_key`` (another row has the same position or
    tile key), ``out_of_range``, ``row_key``, ``tile_key``, ``not_png``. Only key
    columns and the first eight image bytes are read. Repeats are counted per
    identity with map-side partial counts and joined back, so a key repeated on
    many rows never lands in one task as a whole group.
    """
    meta = tiles.select(
        "tile_key", "zoom", "x", "y", "row_key", F.substring("image", 1, 8).alias("head")
    )
    pos = meta.groupBy("zoom", "x", "y").agg(F.count(F.lit(1)).alias("n_pos"))
    keys = meta.groupBy("tile_key").agg(F.count(F.lit(1)).alias("n_key"))
    meta = meta.join(pos, meta["zoom"].eqNullSafe(pos["zoom"]) & meta["x"].eqNullSafe(pos["x"])
                     & meta["y"].eqNullSafe(pos["y"]), "left").drop(pos["zoom"], pos["x"], pos["y"])
    meta = meta.join(keys, meta["tile_key"].eqNullSafe(keys["tile_key"]), "left").drop(keys["tile_key"])
    in_range = F.col("x").between(0, grid.GRID_COLUMNS - 1) & F.col("y").between(0, grid.GRID_ROWS - 1)
    want_row = grid.row_key(F.col("x"), F.col("y"))
    want_tile = grid.tile_key(F.col("x"), F.col("y"), F.col("zoom"))
    rule = (
        F.when((F.col("n_pos") > 1) | (F.col("n_key") > 1), F.lit("duplicate_key"))
        .when(~F.coalesce(in_range, F.lit(False)), F.lit("out_of_range"))
        .when(~F.coalesce(F.col("row_key") == want_row, F.lit(False)), F.lit("row_key"))
        .when(~F.coalesce(F.col("tile_key") == want_tile, F.lit(False)), F.lit("tile_key"))
        .when(~F.coalesce(F.col("head") == F.lit(bytearray(png.SIGNATURE)), F.lit(False)), F.lit("not_png"))
    )
    return meta.withColumn("rule", rule).where(F.col("rule").isNotNull()).select(
        "tile_key", "zoom", "x", "y", "rule"
    )


def changed_pixels_per_tile(
    tiles: DataFrame, files: DataFrame, side: int = DEFAULT_SIDE, zoom: int = locate.DEFAULT_ZOOM
) -> DataFrame:
    """For each stored tile a new winner would replace: pixels whose colour changes.

    The winner is rendered where its file is read, so only two PNGs per pair
    (the stored one and the new one) meet in the join, never raw raster bytes.
    Pixels are compared after decoding both PNGs, one pair at a time. A stored
    image of another size, or one that does not decode, counts every new pixel as
    changed.
    """
    pixels = (side - 1) ** 2
    stored = _with_cell(tiles.where(F.col("zoom") == zoom).select("tile_key", "x", "y", "image"))
    pairs = F.broadcast(
        stored.select("tile_key", "lat", "lng").join(_winners(files), ["lat", "lng"]).select("tile_key", "new_path")
    )
    rendered = files.join(pairs, files["path"] == pairs["new_path"]).select(
        "tile_key", "new_path", render_png(F.col("content"), side).alias("new_image")
    )
    compared = rendered.join(stored.select("tile_key", "image"), "tile_key")
    changed = F.coalesce(png_differences(F.col("image"), F.col("new_image")), F.lit(pixels)).cast("bigint")
    return compared.select(
        "tile_key", "new_path", changed.alias("changed"), (changed / F.lit(pixels)).cast("double").alias("share")
    )


def _keyed_cells(log: DataFrame) -> DataFrame:
    keyed = lookup.keyed_once(log)
    return keyed.select(
        "tile_key",
        "routed",
        F.struct(F.col("key_zoom").alias("zoom"), F.col("key_x").alias("x"), F.col("key_y").alias("y")).alias("c"),
    )


def fixable_misses(log: DataFrame, tiles: DataFrame, files: DataFrame, zoom: int = locate.DEFAULT_ZOOM) -> DataFrame:
    """Requested, unstored keys at ``zoom`` whose cell has a delivered raster."""
    keyed = _keyed_cells(log).where(F.col("tile_key").isNotNull() & (F.col("c.zoom") == zoom))
    missing = keyed.join(lookup.stored_keys(tiles).select("tile_key"), "tile_key", "left_anti")
    counts = missing.groupBy("tile_key", "c").agg(F.count(F.lit(1)).alias("requests"))
    winners = locate.latest_per_cell(files).select(
        grid.x_of_lng(F.col("lng")).alias("x"), grid.y_of_lat(F.col("lat")).alias("y"), "path"
    )
    cells = counts.select("tile_key", "requests", "c.x", "c.y")
    return cells.join(F.broadcast(winners), ["x", "y"]).select("tile_key", "requests", "path")


def zoom_coverage_gaps(log: DataFrame, tiles: DataFrame, files: DataFrame) -> DataFrame:
    """Requested cells of each zoom label without a stored tile and without any raster.

    ``zoom, lat, lng, requests``, for planning deliveries. Repeated log lines count once, and
    keys off the grid name no cell. A tile covers its cell at its own zoom only, a raster at
    every zoom. Requests are counted per key before the joins.
    """
    asked = lookup.keyed_once(log).where(
        F.col("key_x").between(0, grid.GRID_COLUMNS - 1) & F.col("key_y").between(0, grid.GRID_ROWS - 1)
    )
    counts = asked.groupBy("tile_key", F.col("key_zoom").alias("zoom"), "key_x", "key_y").agg(
        F.count(F.lit(1)).alias("requests")
    )
    missing = counts.join(tiles.select("tile_key"), "tile_key", "left_anti").select(
        "zoom", grid.lat_of_y(F.col("key_y")).alias("lat"), grid.lng_of_x(F.col("key_x")).alias("lng"), "requests"
    )
    delivered = locate.latest_per_cell(files).select("lat", "lng")
    # At most one row per cell of the grid.
    return missing.join(F.broadcast(delivered), ["lat", "lng"], "left_anti").select("zoom", "lat", "lng", "requests")


def rebuilt_hit_ratio(log: DataFrame, tiles: DataFrame, files: DataFrame, zoom: int = locate.DEFAULT_ZOOM) -> DataFrame:
    """Hit ratio of routed requests now, and after merging the current deliveries."""
    routed = _keyed_cells(log).where(F.col("routed"))
    now = lookup.stored_keys(tiles).select("tile_key", F.col("stored").alias("now"))
    built = locate.latest_per_cell(files).select(
        grid.tile_key(grid.x_of_lng(F.col("lng")), grid.y_of_lat(F.col("lat")), F.lit(zoom)).alias("tile_key"),
        F.lit(True).alias("new"),
    )
    flagged = routed.join(now, "tile_key", "left").join(F.broadcast(built), "tile_key", "left")
    totals = flagged.agg(
        F.count(F.lit(1)).alias("routed"),
        F.count(F.col("now")).alias("hits_now"),
        F.count(F.when(F.col("now").isNotNull() | F.col("new").isNotNull(), F.lit(1))).alias("hits_after"),
    )
    rows = totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("now").alias("table_state"), F.col("routed"), F.col("hits_now").alias("hits")),
                F.struct(F.lit("after").alias("table_state"), F.col("routed"), F.col("hits_after").alias("hits")),
            )
        )
    )
    return rows.withColumn(
        "hit_ratio", F.when(F.col("routed") > 0, F.col("hits") / F.col("routed")).cast("double")
    )


def nearest_stored_tile(log: DataFrame, tiles: DataFrame, zoom: int = locate.DEFAULT_ZOOM) -> DataFrame:
    """For each requested, unstored key on the grid at ``zoom``: the closest stored tile.

    Distance is ``max(|dy|, min(|dx|, 360 - |dx|))``; ties go to the least
    ``(y, x)``. Stored tiles are summarised per grid row (at most 180 rows of at
    most 360 columns, a bound set by the grid), and each missing key is paired
    with each occupied row through an equi-join on the row number, so work per
    key is at most one pass over each row's columns and no pair list of tiles is
    built.
    """
    keyed = lookup.with_key(log.select("request_path"))
    missing = (
        keyed.where(
            (F.col("key_zoom") == zoom)
            & F.col("key_x").between(0, grid.GRID_COLUMNS - 1)
            & F.col("key_y").between(0, grid.GRID_ROWS - 1)
        )
        .select("tile_key", F.col("key_x").alias("x0"), F.col("key_y").alias("y0"))
        .distinct()
        .join(lookup.stored_keys(tiles).select("tile_key"), "tile_key", "left_anti")
    )
    rows = F.broadcast(
        tiles.where(F.col("zoom") == zoom)
        .groupBy(F.col("y").alias("cy"))
        .agg(F.array_sort(F.collect_set("x")).alias("xs"))
    )
    # Rows that hold a candidate: at most 180 numbers, so fetching them is bounded.
    occupied = sorted(r["cy"] for r in rows.select("cy").collect() if r["cy"] is not None)
    if not occupied:
        return missing.select("tile_key", F.lit(None).cast("string").alias("near_key"),
                              F.lit(None).cast("int").alias("distance")).limit(0)
    probes = missing.withColumn("cy", F.explode(F.array(*[F.lit(y) for y in occupied])))
    joined = probes.join(rows, "cy")

    def wrap_dx(xc):
        d = F.abs(xc - F.col("x0"))
        return F.least(d, F.lit(grid.GRID_COLUMNS) - d)

    dy = F.abs(F.col("cy") - F.col("y0"))
    best = joined.withColumn("dist", F.greatest(dy, F.array_min(F.transform("xs", wrap_dx))))
    best = best.withColumn("cx", F.array_min(F.filter("xs", lambda xc: wrap_dx(xc) <= F.col("dist"))))
    nearest = best.groupBy("tile_key").agg(F.min(F.struct("dist", "cy", "cx")).alias("b"))
    stored = F.broadcast(
        tiles.where(F.col("zoom") == zoom).select(
            F.col("x").alias("cx"), F.col("y").alias("cy"), F.col("tile_key").alias("near_key")
        )
    )
    return nearest.select(
        "tile_key", F.col("b.cx").alias("cx"), F.col("b.cy").alias("cy"), F.col("b.dist").alias("distance")
    ).join(stored, ["cx", "cy"]).select("tile_key", "near_key", F.col("distance").cast("int"))


# DuckDB reference SQL over tile_store, dem_files and tile_requests.
_STORED = "(SELECT *, y - 90 AS lat, x - 180 AS lng FROM tile_store)"

STALE_TILES_SQL = f"""WITH {grid.LOCATED_FILES_SQL}
SELECT t.tile_key, t.modificationTime AS stored_time, w.path AS new_path, w.modificationTime AS new_time
FROM {_STORED} t JOIN winner_files w ON w.lat = t.lat AND w.lng = t.lng
WHERE t.zoom = 7 AND (t.modificationTime IS NULL OR w.modificationTime > t.modificationTime)
"""

ORPHAN_TILES_SQL = f"""WITH {grid.LOCATED_FILES_SQL}
SELECT tile_key, zoom, x, y, path FROM {_STORED} t
WHERE NOT EXISTS (SELECT 1 FROM located_files f WHERE f.lat = t.lat AND f.lng = t.lng)
"""

TILE_CHANGES_SQL = f"""WITH {grid.LOCATED_FILES_SQL},
new AS (SELECT 7 AS zoom, lng + 180 AS x, lat + 90 AS y, path AS new_path FROM winner_files)
SELECT CAST(coalesce(t.zoom, n.zoom) AS INTEGER) AS zoom, CAST(coalesce(t.x, n.x) AS INTEGER) AS x,
       CAST(coalesce(t.y, n.y) AS INTEGER) AS y,
       CASE WHEN t.tile_key IS NULL THEN 'added' WHEN n.new_path IS NULL THEN 'kept' ELSE 'replaced' END AS change,
       t.path AS old_path, n.new_path
FROM tile_store t FULL OUTER JOIN new n ON t.zoom = n.zoom AND t.x = n.x AND t.y = n.y
"""

TILE_SIZE_SUMMARY_SQL = """
SELECT zoom, CAST(count(*) AS BIGINT) AS tiles, CAST(sum(octet_length(image)) AS BIGINT) AS bytes,
       CAST(min(octet_length(image)) AS BIGINT) AS min_bytes, CAST(max(octet_length(image)) AS BIGINT) AS max_bytes,
       sum(octet_length(image)) / count(*) AS mean_bytes
FROM tile_store GROUP BY zoom
"""

CHECK_TILE_STORE_SQL = """
WITH flagged AS (
  SELECT *, count(*) OVER (PARTITION BY zoom, x, y) AS n_pos, count(*) OVER (PARTITION BY tile_key) AS n_key
  FROM tile_store),
ruled AS (
  SELECT tile_key, zoom, x, y,
         CASE WHEN n_pos > 1 OR n_key > 1 THEN 'duplicate_key'
              WHEN NOT (x BETWEEN 0 AND 359 AND y BETWEEN 0 AND 179) THEN 'out_of_range'
              WHEN row_key IS DISTINCT FROM (CAST(x AS VARCHAR) || ',' || CAST(y AS VARCHAR)) THEN 'row_key'
              WHEN tile_key IS DISTINCT FROM (CAST(x AS VARCHAR) || ',' || CAST(y AS VARCHAR) || ','
                                              || CAST(zoom AS VARCHAR)) THEN 'tile_key'
              WHEN hex(image[1:8]) IS DISTINCT FROM '89504E470D0A1A0A' THEN 'not_png' END AS rule
  FROM flagged)
SELECT * FROM ruled WHERE rule IS NOT NULL
"""

_KEYED_ONCE = f"WITH {rq.ONCE_SOURCE_SQL} {rq.KEYED_LINES_SQL}, {grid.LOCATED_FILES_SQL}"

FIXABLE_MISSES_SQL = f"""{_KEYED_ONCE},
missing AS (
  SELECT tile_key, CAST(x AS INTEGER) AS sx, CAST(180 - CAST(y AS HUGEINT) AS INTEGER) AS sy, count(*) AS requests
  FROM keyed_lines
  WHERE tile_key IS NOT NULL AND key_zoom = 7 AND tile_key NOT IN (SELECT tile_key FROM tile_store)
  GROUP BY 1, 2, 3)
SELECT m.tile_key, CAST(m.requests AS BIGINT) AS requests, w.path
FROM missing m JOIN winner_files w ON w.lat = m.sy - 90 AND w.lng = m.sx - 180
"""

ZOOM_COVERAGE_GAPS_SQL = f"""{_KEYED_ONCE},
cells AS (
  SELECT tile_key, key_zoom AS zoom, CAST(90 - CAST(y AS HUGEINT) AS INTEGER) AS lat, CAST(x AS INTEGER) - 180 AS lng
  FROM keyed_lines WHERE tile_key IS NOT NULL AND CAST(y AS HUGEINT) BETWEEN 1 AND 180 AND CAST(x AS INTEGER) BETWEEN 0 AND 359)
SELECT zoom, lat, lng, count(*) AS requests FROM cells c
WHERE tile_key NOT IN (SELECT tile_key FROM tile_store)
  AND NOT EXISTS (SELECT 1 FROM winner_files w WHERE w.lat = c.lat AND w.lng = c.lng)
GROUP BY ALL
"""

REBUILT_HIT_RATIO_SQL = f"""{_KEYED_ONCE},
built AS (SELECT CAST(lng + 180 AS VARCHAR) || ',' || CAST(lat + 90 AS VARCHAR) || ',7' AS tile_key FROM winner_files),
flags AS (
  SELECT tile_key IN (SELECT tile_key FROM tile_store) AS now,
         tile_key IN (SELECT tile_key FROM tile_store) OR tile_key IN (SELECT tile_key FROM built) AS after
  FROM keyed_lines WHERE routed),
totals AS (SELECT count(*) AS routed, count(*) FILTER (WHERE now) AS hits_now,
                  count(*) FILTER (WHERE after) AS hits_after FROM flags)
SELECT 'now' AS table_state, CAST(routed AS BIGINT) AS routed, CAST(hits_now AS BIGINT) AS hits,
       CASE WHEN routed > 0 THEN hits_now / routed END AS hit_ratio FROM totals
UNION ALL
SELECT 'after', CAST(routed AS BIGINT), CAST(hits_after AS BIGINT),
       CASE WHEN routed > 0 THEN hits_after / routed END FROM totals
"""

NEAREST_STORED_TILE_SQL = f"""WITH {rq.ALL_SOURCE_SQL} {rq.KEYED_LINES_SQL},
missing AS (
  SELECT DISTINCT tile_key, CAST(x AS INTEGER) AS x0, CAST(180 - CAST(y AS HUGEINT) AS INTEGER) AS y0
  FROM keyed_lines
  WHERE tile_key IS NOT NULL AND key_zoom = 7 AND tile_key NOT IN (SELECT tile_key FROM tile_store)),
on_grid AS (SELECT * FROM missing WHERE x0 BETWEEN 0 AND 359 AND y0 BETWEEN 0 AND 179),
scored AS (
  SELECT m.tile_key, t.tile_key AS near_key, t.x, t.y,
         greatest(abs(t.y - m.y0), least(abs(t.x - m.x0), 360 - abs(t.x - m.x0))) AS distance
  FROM on_grid m CROSS JOIN (SELECT * FROM tile_store WHERE zoom = 7) t)
SELECT tile_key, arg_min(near_key, (distance, y, x)) AS near_key, CAST(min(distance) AS INTEGER) AS distance
FROM scored GROUP BY tile_key
"""
