"""Tile request paths: routing, and turning a request into a stored tile key.

The tile route is ``/api.tiles/Z/X/Y`` (the prefix in any letter case) with three
non-empty segments and an optional final ``/``; nothing is trimmed, and a query
string or a fourth segment leaves the path unrouted.

Requests count rows from the top (north) while the tile table counts them from
the south, so the stored key of ``/Z/X/Y`` is ``"X,(180-Y),Z"``. ``X`` and ``Z``
are compared as text and must be 32-bit integers spelled canonically (``0179``
or ``07`` miss); ``Y`` is read as a number, an optional ``-`` and ASCII digits
(``046`` is 46), and ``180-Y`` must fit in 32 bits. Anything else gives no key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUTE_PATTERN = r"^/(?i:api\.tiles)/([^/?]+)/([^/?]+)/([^/?]+)/?\z"
ROW_PATTERN = r"^-?[0-9]+\z"
FLIP_ROWS = 180
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

STATUS_HIT = "hit"
STATUS_FALLBACK = "fallback"
STATUS_NOT_FOUND = "not_found"
PNG_CONTENT_TYPE = "image/png"


def routed(path: Column) -> Column:
    """True when a path is a tile request; false for other and null paths."""
    return F.coalesce(path.rlike(ROUTE_PATTERN), F.lit(False))


# DuckDB reference SQL: the same routing and key rules, written independently.
# A query defines ``request_source`` (all lines, or one per request_id) and then
# appends these CTEs: ``keyed_lines`` adds routed, z, x, y and tile_key, and
# ``status_lines`` adds status against ``tile_store``.
ROUTE_SQL_PATTERN = r"^/(?i:api\.tiles)/([^/?]+)/([^/?]+)/([^/?]+)/?$"
KEYED_LINES_SQL = f"""
routed_lines AS (
  SELECT *,
         coalesce(regexp_matches(request_path, '{ROUTE_SQL_PATTERN}'), false) AS routed,
         regexp_extract(request_path, '{ROUTE_SQL_PATTERN}', 1) AS z_txt,
         regexp_extract(request_path, '{ROUTE_SQL_PATTERN}', 2) AS x_txt,
         regexp_extract(request_path, '{ROUTE_SQL_PATTERN}', 3) AS y_txt
  FROM request_source),
keyed_lines AS (
  SELECT *,
         CASE WHEN routed THEN z_txt END AS z,
         CASE WHEN routed THEN x_txt END AS x,
         CASE WHEN routed THEN y_txt END AS y,
         CASE WHEN routed
               AND CAST(TRY_CAST(x_txt AS INTEGER) AS VARCHAR) = x_txt
               AND CAST(TRY_CAST(z_txt AS INTEGER) AS VARCHAR) = z_txt
               AND regexp_matches(y_txt, '^-?[0-9]+$')
               AND 180 - TRY_CAST(y_txt AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN TRY_CAST(z_txt AS INTEGER) END AS key_zoom,
         CASE WHEN routed
               AND CAST(TRY_CAST(x_txt AS INTEGER) AS VARCHAR) = x_txt
               AND CAST(TRY_CAST(z_txt AS INTEGER) AS VARCHAR) = z_txt
               AND regexp_matches(y_txt, '^-?[0-9]+$')
               AND 180 - TRY_CAST(y_txt AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN x_txt || ',' || CAST(180 - TRY_CAST(y_txt AS HUGEINT) AS VARCHAR) || ',' || z_txt
         END AS tile_key
  FROM routed_lines),
status_lines AS (
  SELECT k.*,
         CASE WHEN NOT k.routed THEN 'not_found'
              WHEN s.tile_key IS NOT NULL THEN 'hit'
              ELSE 'fallback' END AS status
  FROM keyed_lines k
  LEFT JOIN (SELECT DISTINCT tile_key FROM tile_store) s ON k.tile_key = s.tile_key)
"""
ONCE_SOURCE_SQL = "request_source AS (SELECT DISTINCT * FROM tile_requests),"
ALL_SOURCE_SQL = "request_source AS (SELECT * FROM tile_requests),"
UTC_DAY_SQL = "CAST(timezone('UTC', requested_at) AS DATE)"
