"""Filling no-data holes of a cell's newest raster from its earlier deliveries."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reliefmap.functions import palette
from reliefmap.functions.raster import DEFAULT_SIDE, expected_length
from reliefmap.operators import locate

VERSIONS_PER_MERGE = 32
_NO_DATA = np.array(palette.NO_DATA, ">i2")


@F.arrow_udf(LongType())
def count_voids(contents: pa.Array) -> pa.Array:
    """No-data samples of each raster."""
    return pa.array([int((np.frombuffer(c.as_py(), ">i2") == _NO_DATA).sum()) for c in contents], pa.int64())


_MERGED = "lat int, lng int, turn bigint, path string, holes bigint, content binary"
_ARROW = pa.schema(
    {"lat": pa.int32(), "lng": pa.int32(), "turn": pa.int64(), "path": pa.string(), "holes": pa.int64(), "content": pa.binary()}
)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lay sorted versions of each cell and turn over each other, newest on top.

    Holds one raster of the current group beside the batch that is read.
    """
    key = top = None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(_ARROW.names, (*key, *top[:2], top[2].tobytes())))], _ARROW)

    for batch in batches:
        for lat, lng, turn, path, holes, content in zip(*(batch.column(name) for name in _ARROW.names)):
            this = (lat.as_py(), lng.as_py(), turn.as_py())
            heights = np.frombuffer(content.as_py(), ">i2")
            if this != key:
                if key is not None:
                    yield finished()
                key, top = this, (path.as_py(), holes.as_py(), heights.copy())
            else:
                np.copyto(top[2], heights, where=top[2] == _NO_DATA)
    if key is not None:
        yield finished()


def patch_raster_voids(
    files: DataFrame, side: int = DEFAULT_SIDE, versions_per_merge: int = VERSIONS_PER_MERGE
) -> DataFrame:
    """One raster per cell: the newest one, its holes filled from the newest version with data there.

    Only located files of exactly ``side**2`` samples take part. Returns ``lat, lng, path`` (of
    the newest), ``content``, ``patched`` (holes that were filled) and ``voids`` (holes that are
    left). Copies of a file under other paths change nothing.

    Versions are put in order on metadata alone. Only cells whose newest raster has holes send
    rasters between tasks. They are merged ``versions_per_merge`` neighbours in time at a time,
    and the results again, until one is left, so a cell with very many deliveries is spread over
    many tasks, each holding a few rasters. The session needs a checkpoint folder.
    """
    complete = locate.located(locate.with_cell(files.where(F.col("length") == expected_length(side))))
    newest_first = Window.partitionBy("lat", "lng").orderBy(F.desc("modificationTime"), F.desc("path"))
    winners = complete.groupBy("lat", "lng").agg(
        F.max(F.struct("modificationTime", "path")).path.alias("path"), F.count(F.lit(1)).alias("versions")
    )
    # At most one row per cell of the grid.
    newest = files.select("path", "content").join(F.broadcast(winners), "path")
    holes = newest.select("lat", "lng", "path", "versions", count_voids("content").alias("holes")).checkpoint()
    broken = holes.where("holes > 0 and versions > 1").select("lat", "lng", "holes", "versions")

    whole = newest.drop("versions").join(F.broadcast(holes.where("holes = 0 or versions = 1")), ["lat", "lng", "path"])
    kept = whole.select("lat", "lng", "path", "content", F.lit(0).cast("bigint").alias("patched"), F.col("holes").alias("voids"))

    order = complete.select("lat", "lng", "path", "modificationTime").join(
        F.broadcast(broken.drop("versions")), ["lat", "lng"]
    )
    ranked = order.withColumn("turn", F.row_number().over(newest_first).cast("bigint") - 1).drop("modificationTime")
    merged = files.select("path", "content").join(ranked, "path")
    left = broken.agg(F.max("versions")).first()[0] or 0
    while left > 1:
        merged = _merged_once(merged, versions_per_merge)
        left = -(-left // versions_per_merge)
    voids = count_voids("content")
    filled = merged.withColumn("voids", voids).select(
        "lat", "lng", "path", "content", (F.col("holes") - F.col("voids")).alias("patched"), "voids"
    )
    return kept.unionByName(filled)


def _merged_once(versions: DataFrame, size: int) -> DataFrame:
    group: Column = F.floor(F.col("turn") / size)
    dealt = versions.withColumns({"place": F.col("turn"), "turn": group}).repartition("lat", "lng", "turn")
    ordered = dealt.sortWithinPartitions("lat", "lng", "turn", "place")
    return ordered.select("lat", "lng", "turn", "path", "holes", "content").mapInArrow(_merge, _MERGED)
