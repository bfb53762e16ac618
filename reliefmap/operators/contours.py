"""Contour lines over all rasters, joined across their borders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefmap.functions.contours import inner_lines, level_of, seam_lines, whole_line
from reliefmap.functions.edges import raster_edges
from reliefmap.functions.raster import DEFAULT_SIDE
from reliefmap.operators import locate
from reliefmap.operators.regions import connect

BORDERS = ("south", "east", "next_south", "next_east", "corner")


def _seams(winners: DataFrame, side: int) -> DataFrame:
    """``lat, lng, borders``: what each cell's tile and its neighbours to the east and south hold at their seam."""
    lat, lng = F.col("lat"), F.col("lng")

    def sent(to_lat, to_lng, **edges):
        held = [F.col(f"e.{edges[b]}") if b in edges else F.lit(None).cast("binary") for b in BORDERS]
        return F.struct(to_lat.alias("lat"), to_lng.alias("lng"), *[h.alias(b) for h, b in zip(held, BORDERS)])

    edges = winners.select("lat", "lng", raster_edges(F.col("content"), side, trimmed=True).alias("e"))
    met = edges.select(
        F.inline(
            F.array(
                sent(lat, lng, south="south", east="east"),
                sent(lat + 1, lng, next_south="north"),
                sent(lat, lng - 1, next_east="west"),
                sent(lat + 1, lng - 1, corner="north"),
            )
        )
    )
    seams = met.groupBy("lat", "lng").agg(*[F.first(b, ignorenulls=True).alias(b) for b in BORDERS])
    return seams.where("south is not null").select("lat", "lng", F.struct(*BORDERS).alias("borders"))


def contour_lines(files: DataFrame, interval: int = 100, side: int = DEFAULT_SIDE) -> DataFrame:
    """One row per contour line: ``level, closed, crossings, south, north, west, east, line``.

    Lines are drawn at every multiple of ``interval`` through the pixels of each cell's newest
    raster, with the higher ground on their left. ``line`` lists where they cross the grid, each
    crossing once. A line ends only at missing heights, at the border of the coverage or at
    longitude 180.

    Each raster is traced on its own, and so are the seams between neighbours, for which only edges
    cross the shuffle. Connected components over the ends of these pieces tell which make up
    one line. The session needs a checkpoint folder.
    """
    winners = locate.winning_files(files.select("path", "name", "modificationTime", "content"))
    inner = winners.select(F.inline(inner_lines(F.col("content"), F.col("lat"), F.col("lng"), interval, side)))
    seams = _seams(winners, side).select(F.inline(seam_lines(F.col("borders"), F.col("lat"), F.col("lng"), interval, side)))
    pieces = inner.unionByName(seams).checkpoint()

    closed = pieces.where("start = end").select(
        F.col("start").alias("crossing"), F.lit(True).alias("closed"), F.expr("slice(line, 2, size(line) - 1)").alias("line")
    )
    parts = pieces.where("start != end")
    ends = parts.select(F.greatest("start", "end").alias("u"), F.least("start", "end").alias("v"))
    labels = connect(ends.distinct()).withColumnRenamed("u", "start")
    joined = (
        parts.join(labels, "start", "left")
        .groupBy(F.coalesce("label", "start").alias("crossing"))
        .agg(whole_line(F.collect_list(F.struct("start", "end", "line"))).alias("whole"))
        .select("crossing", "whole.*")
    )
    lines = closed.unionByName(joined).withColumn("level", level_of(F.col("crossing"), interval))
    return lines.select(
        "level",
        "closed",
        F.size("line").cast("bigint").alias("crossings"),
        F.array_min("line.latitude").alias("south"),
        F.array_max("line.latitude").alias("north"),
        F.array_min("line.longitude").alias("west"),
        F.array_max("line.longitude").alias("east"),
        "line",
    )
