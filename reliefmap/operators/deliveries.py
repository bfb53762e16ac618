"""Reports on raster deliveries: repeats, copies, daily volume, rejects and coverage.

Content is compared by its SHA-256 digest, computed where the file is read, so
only 32-byte digests cross a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefmap.functions import grid
from reliefmap.functions import time as tm
from reliefmap.functions.raster import DEFAULT_SIDE, SERVICE_TABLE_SIDE, expected_length
from reliefmap.operators import locate
from reliefmap.operators.common import bounded_broadcast


# Copy groups (size, digest, count, least path: about 180 bytes each) cheap to broadcast.
GROUP_BROADCAST_ROWS = 200_000


def _digest():
    return F.sha2(F.col("content"), 256)


def repeated_cell_deliveries(files: DataFrame) -> DataFrame:
    """Cells with two or more located files: versions, time span and the winning path."""
    cells = locate.located(
        locate.with_cell(
            files.select("path", "name", "modificationTime", _digest().alias("digest"))
        )
    )
    per = cells.groupBy("lat", "lng").agg(
        F.count(F.lit(1)).alias("files"),
        F.countDistinct("digest").alias("versions"),
        F.min("modificationTime").alias("first_time"),
        F.max("modificationTime").alias("last_time"),
        F.max(F.struct("modificationTime", "path")).alias("w"),
    )
    return per.where(F.col("files") >= 2).select(
        "lat", "lng", "files", "versions", "first_time", "last_time", F.col("w.path").alias("winner_path")
    )


def identical_content_files(files: DataFrame) -> DataFrame:
    """Files whose non-empty content is byte-identical to another file's.

    Groups are summarised by digest (count and least path, combined map-side),
    then joined back to their members. The group table is broadcast when it has
    at most ``GROUP_BROADCAST_ROWS`` rows, so a digest shared by many files never
    gathers its members in one join task; above that, AQE's skew join splits it.
    """
    digests = files.where(F.length("content") > 0).select(
        "path", F.length("content").alias("size"), _digest().alias("digest")
    )
    groups = digests.groupBy("size", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min("path").alias("keep_path")
    ).where(F.col("copies") >= 2)
    groups = bounded_broadcast(groups, GROUP_BROADCAST_ROWS)
    return digests.join(groups, ["size", "digest"]).select("path", "copies", "keep_path")


def delivery_day_summary(files: DataFrame, side: int = DEFAULT_SIDE) -> DataFrame:
    """Per UTC day of ``modificationTime``: files, bytes, bad names, incomplete files, cells."""
    cells = locate.with_cell(files.select("path", "name", "modificationTime", "length")).withColumn(
        "day", tm.utc_day(F.col("modificationTime"))
    )
    located = F.col("lat").isNotNull()
    return cells.groupBy("day").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count(F.when(~located, F.lit(1))).alias("unlocatable"),
        F.count(F.when(located & (F.col("length") != expected_length(side)), F.lit(1))).alias("incomplete"),
        F.countDistinct("lat", "lng").alias("cells"),
    )


def quarantine_raster_files(files: DataFrame, side: int = DEFAULT_SIDE) -> DataFrame:
    """Files the build would reject (unlocatable) or misread (empty, short, long)."""
    full = expected_length(side)
    cells = locate.with_cell(files.select("path", "name", "length"))
    reason = (
        F.when(F.col("lat").isNull(), F.lit("unlocatable"))
        .when(F.col("length") == 0, F.lit("empty"))
        .when(F.col("length") < full, F.lit("short"))
        .when(F.col("length") > full, F.lit("long"))
    )
    return cells.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "path", "name", "length", "lat", "lng", "reason"
    )


def covered_cells(files: DataFrame) -> DataFrame:
    """Distinct located ``(lat, lng)``."""
    return locate.located(locate.with_cell(files.select("name"))).select("lat", "lng").distinct()


def coverage_blocks(files: DataFrame, size: int = 10) -> DataFrame:
    """Per ``size``-degree block with coverage: covered cells and their share of the block."""
    blocks = covered_cells(files).select(
        grid.block_of(F.col("lat"), size).alias("lat_block"),
        grid.block_of(F.col("lng"), size).alias("lng_block"),
    )
    return blocks.groupBy("lat_block", "lng_block").agg(F.count(F.lit(1)).alias("cells")).withColumn(
        "share", (F.col("cells") / F.lit(size * size)).cast("double")
    )


# DuckDB reference SQL over dem_files, for the service's raster side.
_FULL = 2 * SERVICE_TABLE_SIDE * SERVICE_TABLE_SIDE

REPEATED_CELL_DELIVERIES_SQL = f"""WITH {grid.LOCATED_FILES_SQL}
SELECT lat, lng, CAST(count(*) AS BIGINT) AS files, CAST(count(DISTINCT content) AS BIGINT) AS versions,
       min(modificationTime) AS first_time, max(modificationTime) AS last_time,
       arg_max(path, (modificationTime, path)) AS winner_path
FROM located_files WHERE lat IS NOT NULL GROUP BY lat, lng HAVING count(*) >= 2
"""

IDENTICAL_CONTENT_FILES_SQL = """
WITH groups AS (
  SELECT content, count(*) AS copies, min(path) AS keep_path FROM dem_files
  WHERE octet_length(content) > 0 GROUP BY content HAVING count(*) >= 2)
SELECT f.path, CAST(g.copies AS BIGINT) AS copies, g.keep_path FROM dem_files f JOIN groups g ON f.content = g.content
"""

DELIVERY_DAY_SUMMARY_SQL = f"""WITH {grid.LOCATED_FILES_SQL}
SELECT CAST(timezone('UTC', modificationTime) AS DATE) AS day, CAST(count(*) AS BIGINT) AS files,
       CAST(coalesce(sum(length), 0) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE lat IS NULL) AS BIGINT) AS unlocatable,
       CAST(count(*) FILTER (WHERE lat IS NOT NULL AND length <> {_FULL}) AS BIGINT) AS incomplete,
       CAST(count(DISTINCT (lat, lng)) FILTER (WHERE lat IS NOT NULL) AS BIGINT) AS cells
FROM located_files GROUP BY 1
"""

QUARANTINED_FILES_SQL = f"""WITH {grid.LOCATED_FILES_SQL}
SELECT path, name, length, lat, lng,
       CASE WHEN lat IS NULL THEN 'unlocatable' WHEN length = 0 THEN 'empty'
            WHEN length < {_FULL} THEN 'short' ELSE 'long' END AS reason
FROM located_files WHERE lat IS NULL OR length <> {_FULL}
"""

COVERAGE_BLOCKS_SQL = f"""WITH {grid.LOCATED_FILES_SQL},
cells AS (SELECT DISTINCT lat, lng FROM located_files WHERE lat IS NOT NULL)
SELECT CAST(floor(lat / 10) * 10 AS INTEGER) AS lat_block, CAST(floor(lng / 10) * 10 AS INTEGER) AS lng_block,
       CAST(count(*) AS BIGINT) AS cells, count(*) / 100.0 AS share
FROM cells GROUP BY 1, 2
"""
