"""Answering tile requests in bulk: parse paths, resolve keys, fetch images.

A request log of any size is answered as one job. Every input row gives exactly
one output row, repeats included. Requests learn whether their key is stored by
joining the distinct stored keys (one short text per tile, broadcast only when
their count is bounded); images are then fetched with a shuffle join that AQE
splits when one tile takes a large share of the log.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefmap.functions import requests as rq
from reliefmap.functions.requests import ALL_SOURCE_SQL, KEYED_LINES_SQL
from reliefmap.operators.common import bounded_broadcast


PREFIX_LENGTH = len("/api.tiles/")


def with_key(log: DataFrame) -> DataFrame:
    """Add the routing and key columns of ``request_path``.

    Adds ``routed``, the raw segment texts ``seg_z, seg_x, seg_y`` (null when not
    routed), the stored position ``key_zoom, key_x, key_y`` and ``tile_key``
    (all null without a valid key). The route pattern is matched once; segments
    come from a plain split, so the expressions stay small even where the
    optimizer inlines them into a pushed-down filter.
    """
    path = F.col("request_path")
    split = log.withColumns(
        {
            "routed": rq.routed(path),
            "_segments": F.split(F.substr(path, F.lit(PREFIX_LENGTH + 1)), "/"),
        }
    )
    raw = split.withColumns(
        {f"_raw_{n}": F.try_element_at("_segments", F.lit(i)) for i, n in ((1, "z"), (2, "x"), (3, "y"))}
    ).drop("_segments")
    parsed = raw.withColumns(
        {
            "_z": F.col("_raw_z").try_cast("int"),
            "_x": F.col("_raw_x").try_cast("int"),
            "_y": F.when(F.col("_raw_y").rlike(rq.ROW_PATTERN), F.col("_raw_y").try_cast("bigint")),
        }
    )
    flipped = F.try_subtract(F.lit(rq.FLIP_ROWS).cast("bigint"), F.col("_y"))
    ok = (
        F.col("routed")
        & (F.col("_z").cast("string") == F.col("_raw_z"))
        & (F.col("_x").cast("string") == F.col("_raw_x"))
        & flipped.between(rq.INT_MIN, rq.INT_MAX)
    )
    checked = parsed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    keyed = checked.withColumns(
        {
            "seg_z": F.when(F.col("routed"), F.col("_raw_z")),
            "seg_x": F.when(F.col("routed"), F.col("_raw_x")),
            "seg_y": F.when(F.col("routed"), F.col("_raw_y")),
            "key_zoom": F.when(F.col("_ok"), F.col("_z")),
            "key_x": F.when(F.col("_ok"), F.col("_x")),
            "key_y": F.when(F.col("_ok"), flipped.cast("int")),
            "tile_key": F.when(
                F.col("_ok"),
                F.concat(F.col("_raw_x"), F.lit(","), flipped.cast("string"), F.lit(","), F.col("_raw_z")),
            ),
        }
    )
    return keyed.drop("_raw_z", "_raw_x", "_raw_y", "_z", "_x", "_y", "_ok")


def keyed_once(log: DataFrame, *columns: str) -> DataFrame:
    """One line per ``request_id`` with the given columns and the key columns.

    Keys are computed before the dedupe, so later filters on them stay above
    the aggregation and do not re-inline the parsing into the scan side.
    """
    cols = ["request_id", "request_path", *[c for c in columns if c not in ("request_id", "request_path")]]
    return with_key(log.select(*cols)).dropDuplicates(["request_id"])


def parse_requests(log: DataFrame) -> DataFrame:
    """``request_id, request_path, routed, z, x, y`` with the raw segment texts."""
    return with_key(log.select("request_id", "request_path")).select(
        "request_id",
        "request_path",
        "routed",
        F.col("seg_z").alias("z"),
        F.col("seg_x").alias("x"),
        F.col("seg_y").alias("y"),
    )


def resolve_requests(log: DataFrame) -> DataFrame:
    """``request_id, routed, tile_key`` for every request line."""
    return with_key(log).select("request_id", "routed", "tile_key")


def _tile_keys(tiles: DataFrame) -> DataFrame:
    keys = tiles.select("tile_key").where(F.col("tile_key").isNotNull()).distinct()
    return keys.withColumn("stored", F.lit(True))


def stored_keys(tiles: DataFrame) -> DataFrame:
    """Distinct stored tile keys with a ``stored`` flag, ready to join on."""
    return bounded_broadcast(_tile_keys(tiles))


def with_status(keyed: DataFrame, tiles: DataFrame) -> DataFrame:
    """Add ``status``: hit (key stored), fallback (routed otherwise) or not_found."""
    return _add_status(keyed, stored_keys(tiles))


def status_counts(keyed: DataFrame, tiles: DataFrame, *by: str) -> DataFrame:
    """``requests`` with their ``status`` for each key and combination of the columns ``by``.

    Requests are counted before the join, so a hot tile is a few rows and Spark can choose the
    join by size.
    """
    counts = keyed.groupBy("tile_key", "routed", *by).agg(F.count(F.lit(1)).alias("requests"))
    return _add_status(counts, _tile_keys(tiles))


def _add_status(keyed: DataFrame, stored: DataFrame) -> DataFrame:
    joined = keyed.join(stored, "tile_key", "left")
    status = (
        F.when(~F.col("routed"), F.lit(rq.STATUS_NOT_FOUND))
        .when(F.col("stored").isNotNull(), F.lit(rq.STATUS_HIT))
        .otherwise(F.lit(rq.STATUS_FALLBACK))
    )
    return joined.withColumn("status", status).drop("stored")


# Requests of one hot key are spread over this many join partitions.
SALT_BUCKETS = 32
# A key is hot when it takes at least this share of keyed lines (so at most 100 keys).
HOT_SHARE = 0.01


def heavy_keys(keyed: DataFrame, min_share: float = HOT_SHARE, tracked: int = 10_000) -> DataFrame:
    """``tile_key, est_requests`` of keys that take at least ``min_share`` of keyed lines.

    One pass: a frequent-items sketch and the line count in the same aggregation. The sketch
    follows ``tracked`` keys, which keeps counts within about ``3 / tracked`` of all lines.
    """
    most = int(1.1 / min_share) + 1
    found = keyed.where(F.col("tile_key").isNotNull()).agg(
        F.count(F.lit(1)).alias("total"),
        F.call_function("approx_top_k", F.col("tile_key"), F.lit(most), F.lit(tracked)).alias("top"),
    )
    return (
        found.select("total", F.inline("top").alias("tile_key", "est_requests"))
        .where(F.col("est_requests") >= min_share * F.col("total"))
        .select("tile_key", "est_requests")
    )


def fetch_images(keyed: DataFrame, tiles: DataFrame, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Add ``image``: the stored bytes of each request's key, null when absent.

    The join shuffles requests by key. A key holding a large share of the log would land in
    one task, so requests of heavy keys are salted by a hash of ``request_id`` into
    ``salt_buckets`` groups, and only those keys' image rows are repeated once per group.
    Requests without a key match nothing and are spread the same way. Other keys join
    unsalted. ``salt_buckets <= 1`` joins plainly.
    """
    images = tiles.select("tile_key", "image").where(F.col("tile_key").isNotNull())
    if salt_buckets <= 1:
        return keyed.join(images, "tile_key", "left")
    hot = F.col("tile_key").isin([r["tile_key"] for r in heavy_keys(keyed).collect()])  # about 100 at most
    spread = F.pmod(F.xxhash64("request_id"), F.lit(salt_buckets)).cast("int")
    left = keyed.withColumn("_salt", F.when(F.col("tile_key").isNull() | hot, spread).otherwise(0))
    copies = F.when(hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    right = images.withColumn("_salt", F.explode(copies))
    return left.join(right, ["tile_key", "_salt"], "left").drop("_salt")


def fetch_tiles(log: DataFrame, tiles: DataFrame) -> DataFrame:
    """``request_id, tile_key, image`` for every request line."""
    return fetch_images(with_key(log), tiles).select("request_id", "tile_key", "image")


def fill_missing_tiles(fetched: DataFrame, default_image: bytes) -> DataFrame:
    """Classify fetched requests and give routed misses ``default_image``.

    Input has ``request_id, routed, tile_key, image``; output adds ``status``
    and ``content_type`` and returns ``request_id, tile_key, status,
    content_type, image``.
    """
    status = (
        F.when(~F.col("routed"), F.lit(rq.STATUS_NOT_FOUND))
        .when(F.col("image").isNotNull(), F.lit(rq.STATUS_HIT))
        .otherwise(F.lit(rq.STATUS_FALLBACK))
    )
    image = (
        F.when(~F.col("routed"), F.lit(None).cast("binary"))
        .otherwise(F.coalesce(F.col("image"), F.lit(bytearray(default_image))))
    )
    content_type = F.when(F.col("routed"), F.lit(rq.PNG_CONTENT_TYPE))
    return fetched.select(
        "request_id",
        F.when(F.col("routed"), F.col("tile_key")).alias("tile_key"),
        status.alias("status"),
        content_type.alias("content_type"),
        image.alias("image"),
    )


def decode_payloads(tiles: DataFrame, encoding: str = "raw") -> DataFrame:
    """``tile_key, content_type, image`` with binary PNG payloads.

    ``"raw"`` passes bytes through. ``"base64"`` reads each payload as base64 text
    (standard alphabet, padding required, line breaks ignored) and decodes it;
    text that is not valid base64 gives a null image.
    """
    if encoding == "raw":
        image = F.col("image")
    elif encoding == "base64":
        text = F.regexp_replace(F.col("image").cast("string"), r"[\r\n]", "")
        valid = text.rlike(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z")
        image = F.when(valid, F.try_to_binary(text, F.lit("base64")))
    else:
        raise ValueError(f"encoding must be 'raw' or 'base64', not {encoding!r}")
    return tiles.select(
        "tile_key", F.lit(rq.PNG_CONTENT_TYPE).alias("content_type"), image.alias("image")
    )


# DuckDB reference SQL of the lookups, over tile_requests and tile_store.

PARSE_REQUESTS_SQL = f"""
WITH {ALL_SOURCE_SQL} {KEYED_LINES_SQL}
SELECT request_id, request_path, routed, z, x, y FROM keyed_lines
"""

RESOLVE_REQUESTS_SQL = f"""
WITH {ALL_SOURCE_SQL} {KEYED_LINES_SQL}
SELECT request_id, routed, tile_key FROM keyed_lines
"""

FETCH_TILES_SQL = f"""
WITH {ALL_SOURCE_SQL} {KEYED_LINES_SQL}
SELECT k.request_id, k.tile_key, s.image
FROM keyed_lines k LEFT JOIN tile_store s ON k.tile_key = s.tile_key
"""

RAW_PAYLOADS_SQL = "SELECT tile_key, 'image/png' AS content_type, image FROM tile_store"


def served_requests_sql(default_image: bytes) -> str:
    """Reference SQL of answering every request line with a given default image."""
    return f"""
WITH {ALL_SOURCE_SQL} {KEYED_LINES_SQL}
SELECT k.request_id,
       CASE WHEN k.routed THEN k.tile_key END AS tile_key,
       CASE WHEN NOT k.routed THEN 'not_found' WHEN s.image IS NOT NULL THEN 'hit' ELSE 'fallback' END AS status,
       CASE WHEN k.routed THEN 'image/png' END AS content_type,
       CASE WHEN NOT k.routed THEN NULL WHEN s.image IS NOT NULL THEN s.image
            ELSE unhex('{default_image.hex().upper()}') END AS image
FROM keyed_lines k LEFT JOIN tile_store s ON k.tile_key = s.tile_key
"""
