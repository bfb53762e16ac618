"""The one-degree grid: placing raster names on it and addressing its tiles.

A raster's base name starts with its south-west corner, e.g. ``N44W001``:
hemisphere letter, two latitude digits, hemisphere letter, three longitude digits,
in any letter case. Only the letters at positions 0 and 3 set the signs, so
``S00`` is the same cell as ``N00``; the extension and anything after the first
seven characters are ignored. A cell is located when latitude lies in -90..89 and
longitude in -180..179.

Tiles sit at ``x = lng + 180`` (0..359) and ``y = lat + 90`` (0..179, growing
northward); their keys are the decimal texts ``"x,y"`` (row key) and
``"x,y,zoom"`` (tile key).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_PATTERN = r"^([NSns])([0-9]{2})([EWew])([0-9]{3})"

LAT_MIN, LAT_MAX = -90, 89
LNG_MIN, LNG_MAX = -180, 179
GRID_COLUMNS = LNG_MAX - LNG_MIN + 1
GRID_ROWS = LAT_MAX - LAT_MIN + 1
# Every zoom label holds at most one tile per cell.
CELLS_PER_ZOOM = GRID_COLUMNS * GRID_ROWS


def _signed(letter: Column, digits: Column, negative: str) -> Column:
    value = digits.try_cast("int")
    return F.when(F.upper(letter) == negative, -value).otherwise(value)


def cell_of_name(name: Column) -> Column:
    """``struct<lat:int,lng:int>`` of a raster name; both null when unlocatable."""
    matched = F.coalesce(name.rlike(NAME_PATTERN), F.lit(False))
    lat = _signed(
        F.regexp_extract(name, NAME_PATTERN, 1), F.regexp_extract(name, NAME_PATTERN, 2), "S"
    )
    lng = _signed(
        F.regexp_extract(name, NAME_PATTERN, 3), F.regexp_extract(name, NAME_PATTERN, 4), "W"
    )
    ok = matched & lat.between(LAT_MIN, LAT_MAX) & lng.between(LNG_MIN, LNG_MAX)
    return F.struct(
        F.when(ok, lat).cast("int").alias("lat"), F.when(ok, lng).cast("int").alias("lng")
    )


def geo_key(lat: Column, lng: Column) -> Column:
    """``"lat,lng"`` with signed decimals; null when either part is null."""
    return F.concat(lat.cast("string"), F.lit(","), lng.cast("string"))


def x_of_lng(lng: Column) -> Column:
    return (lng + F.lit(-LNG_MIN)).cast("int")


def y_of_lat(lat: Column) -> Column:
    return (lat + F.lit(-LAT_MIN)).cast("int")


def lat_of_y(y: Column) -> Column:
    return (y + F.lit(LAT_MIN)).cast("int")


def lng_of_x(x: Column) -> Column:
    return (x + F.lit(LNG_MIN)).cast("int")


def row_key(x: Column, y: Column) -> Column:
    """``"x,y"``; ``concat`` (not ``concat_ws``) so that a null part gives no key."""
    return F.concat(x.cast("string"), F.lit(","), y.cast("string"))


def tile_key(x: Column, y: Column, zoom: Column) -> Column:
    """``"x,y,zoom"``; null when any part is null."""
    return F.concat(
        x.cast("string"), F.lit(","), y.cast("string"), F.lit(","), zoom.cast("string")
    )


def block_of(degrees: Column, size: int = 10) -> Column:
    """South-west corner of the ``size``-degree block holding a degree value."""
    return (F.floor(degrees / F.lit(size)) * F.lit(size)).cast("int")


# DuckDB reference SQL: ``located_files`` is dem_files with lat and lng (null when
# unlocatable), reading the name's characters by position; ``winner_files`` keeps
# each cell's file with greatest (modificationTime, path).
LOCATED_FILES_SQL = """
named_files AS (
  SELECT *,
         coalesce(regexp_matches(name, '^[NSns][0-9]{2}[EWew][0-9]{3}'), false) AS name_ok,
         CASE WHEN upper(substr(name, 1, 1)) = 'S' THEN -1 ELSE 1 END
           * TRY_CAST(substr(name, 2, 2) AS INTEGER) AS lat0,
         CASE WHEN upper(substr(name, 4, 1)) = 'W' THEN -1 ELSE 1 END
           * TRY_CAST(substr(name, 5, 3) AS INTEGER) AS lng0
  FROM dem_files),
located_files AS (
  SELECT * EXCLUDE (name_ok, lat0, lng0),
         CAST(CASE WHEN name_ok AND lat0 BETWEEN -90 AND 89 AND lng0 BETWEEN -180 AND 179
                   THEN lat0 END AS INTEGER) AS lat,
         CAST(CASE WHEN name_ok AND lat0 BETWEEN -90 AND 89 AND lng0 BETWEEN -180 AND 179
                   THEN lng0 END AS INTEGER) AS lng
  FROM named_files),
ranked_files AS (
  SELECT *, row_number() OVER (PARTITION BY lat, lng ORDER BY modificationTime DESC, path DESC) AS rn,
         count(*) OVER (PARTITION BY lat, lng) AS candidates
  FROM located_files WHERE lat IS NOT NULL),
winner_files AS (SELECT * EXCLUDE (rn) FROM ranked_files WHERE rn = 1)
"""
