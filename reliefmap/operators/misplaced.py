"""Finding rasters that hold another cell's heights, by the edges they share with neighbours."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefmap.functions import grid
from reliefmap.functions.edges import CLASHES, FITS, edge_agreement, fitting_rows, raster_edges
from reliefmap.functions.raster import DEFAULT_SIDE, expected_length
from reliefmap.operators import locate

SIDES = ("north", "south", "west", "east")
# Suspects meet the edges of the whole grid in blocks. The grid has 64,800 cells, so that a block
# never holds more than 8,100 suspects and 4,050 faces.
SUSPECT_BLOCKS = 8
FACE_BLOCKS = 64


def _edges(files: DataFrame, side: int) -> DataFrame:
    """``lat, lng, path`` and four edges of every cell's winner, if it is a complete raster."""
    winners = locate.winning_files(files.select("path", "name", "modificationTime", "content"))
    whole = winners.where(F.length("content") == expected_length(side))
    edges = whole.select("lat", "lng", "path", raster_edges(F.col("content"), side).alias("e"))
    return edges.select("lat", "lng", "path", "e.*")


def _faces(edges: DataFrame) -> DataFrame:
    """``lat, lng, side, face, from_lat, from_lng``: the edge that a cell meets at each of its sides."""

    def face(lat, lng, side, edge):
        return F.struct(lat.alias("lat"), lng.alias("lng"), F.lit(side).alias("side"), F.col(edge).alias("face"))

    lat, lng = F.col("lat"), F.col("lng")
    met = F.array(
        face(lat - 1, lng, "north", "south"),
        face(lat + 1, lng, "south", "north"),
        face(lat, lng + 1, "west", "east"),
        face(lat, lng - 1, "east", "west"),
    )
    faces = edges.select(lat.alias("from_lat"), lng.alias("from_lng"), F.inline(met))
    return faces.where(
        F.col("lat").between(grid.LAT_MIN, grid.LAT_MAX) & F.col("lng").between(grid.LNG_MIN, grid.LNG_MAX)
    )


def _by_side(edges: DataFrame, *columns: str) -> DataFrame:
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("edge")) for s in SIDES])
    return edges.select(*columns, F.inline(sides))


def _judged(met: DataFrame, *by: str) -> DataFrame:
    """Number of edges that fit and clash, for rows with ``edge`` and ``face``."""
    verdicts = met.withColumn("verdict", edge_agreement(F.col("edge"), F.col("face")))
    return verdicts.groupBy(*by).agg(
        F.count_if(F.col("verdict") == FITS).alias("fits"), F.count_if(F.col("verdict") == CLASHES).alias("clashes")
    )


def _matrix(edges: pd.Series, side: int) -> np.ndarray:
    return np.frombuffer(b"".join(edges), np.int16).reshape(-1, side)


def _places(suspects: DataFrame, faces: DataFrame, side: int) -> DataFrame:
    """``own_lat, own_lng, lat, lng``: cells where at least two edges of a suspect fit."""

    def search(edges: pd.DataFrame, met: pd.DataFrame) -> pd.DataFrame:
        found = []
        for name in SIDES if len(edges) else ():
            there = met[met["side"] == name]
            fitting = list(fitting_rows(_matrix(edges[name], side), _matrix(there["face"], side)))
            pairs = np.array(fitting, int).reshape(-1, 2)
            own = edges[["lat", "lng"]].iloc[pairs[:, 0]].set_axis(["own_lat", "own_lng"], axis=1)
            place = there[["lat", "lng", "from_lat", "from_lng"]].iloc[pairs[:, 1]]
            found.append(pd.concat([own.reset_index(drop=True), place.reset_index(drop=True)], axis=1))
        return pd.concat(found) if found else pd.DataFrame(columns=columns)

    columns = ["own_lat", "own_lng", "lat", "lng", "from_lat", "from_lng"]
    block = F.pmod(F.xxhash64("lat", "lng"), F.lit(SUSPECT_BLOCKS)).cast("int")
    face_block = F.pmod(F.xxhash64("lat", "lng", "side"), F.lit(FACE_BLOCKS)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    edges = suspects.select("lat", "lng", *SIDES, block.alias("b"), every(FACE_BLOCKS).alias("f"))
    used = suspects.select(block.alias("met_by")).distinct()  # at most eight rows
    met = faces.withColumn("part", face_block).join(F.broadcast(used))
    blocks = edges.groupBy("b", "f").cogroup(met.groupBy("met_by", "part"))
    fits = blocks.applyInPandas(search, ", ".join(f"{c} int" for c in columns))
    elsewhere = fits.where("(own_lat, own_lng) != (from_lat, from_lng) and (own_lat, own_lng) != (lat, lng)")
    return elsewhere.groupBy("own_lat", "own_lng", "lat", "lng").count().where("count >= 2").drop("count")


def misplaced_rasters(files: DataFrame, side: int = DEFAULT_SIDE) -> DataFrame:
    """Rasters that hold another cell's heights: ``lat, lng, path, home_lat, home_lng``.

    Neighbouring rasters share the heights along their common edge. A cell's newest raster is
    misplaced if none of its edges fits the neighbours there and two or more clash. Its home is
    the other cell where most edges fit, if two or more do and fewer clash; ties go to the least
    latitude, then longitude. Home is null if there is no such cell.

    Each raster is decoded once, and only edges cross a shuffle. Edges with gaps can't be found
    by a key, so those of misplaced rasters are compared with all others, in blocks. Files of the
    wrong length are left out. The session needs a checkpoint folder.
    """
    edges = _edges(files, side).checkpoint()
    faces = _faces(edges)
    here = _judged(_by_side(edges, "lat", "lng").join(faces, ["lat", "lng", "side"]), "lat", "lng")
    suspects = edges.join(here.where("fits = 0 and clashes >= 2").select("lat", "lng"), ["lat", "lng"]).checkpoint()

    own = suspects.select(F.col("lat").alias("own_lat"), F.col("lng").alias("own_lng"), *SIDES)
    tried = _by_side(own.join(_places(suspects, faces, side), ["own_lat", "own_lng"]), "own_lat", "own_lng", "lat", "lng")
    met = tried.join(faces, ["lat", "lng", "side"]).where("(own_lat, own_lng) != (from_lat, from_lng)")
    homes = (
        _judged(met, "own_lat", "own_lng", "lat", "lng")
        .where("fits >= 2 and clashes < fits")
        .groupBy(F.col("own_lat").alias("lat"), F.col("own_lng").alias("lng"))
        .agg(F.min(F.struct(-F.col("fits"), F.col("lat").alias("home_lat"), F.col("lng").alias("home_lng"))).alias("home"))
    )
    return suspects.join(homes, ["lat", "lng"], "left").select("lat", "lng", "path", "home.home_lat", "home.home_lng")
