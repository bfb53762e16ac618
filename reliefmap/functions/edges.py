"""Edges of rasters as bytes, and how two facing edges agree."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reliefmap.functions import palette
from reliefmap.functions.raster import DEFAULT_SIDE, decode_np, trimmed_np

FITS, CLASHES, UNDECIDED = 1, -1, 0
_PROBES = 16


def raster_edges(content: Column, side: int = DEFAULT_SIDE, trimmed: bool = False) -> Column:
    """``struct<north, south, west, east>``: heights along each edge, as native int16 bytes.

    ``trimmed`` takes the edges of the grid without its last row and column.
    """

    @F.arrow_udf("struct<north:binary,south:binary,west:binary,east:binary>")
    def _edges(blobs: pa.Array) -> pa.Array:
        rows = []
        for blob in blobs:
            heights = decode_np(blob.as_py(), side)
            grid = trimmed_np(heights, side) if trimmed else heights.reshape(side, side)
            edges = {"north": grid[0], "south": grid[-1], "west": grid[:, 0], "east": grid[:, -1]}
            rows.append({name: edge.tobytes() for name, edge in edges.items()})
        return pa.array(rows, pa.struct([(name, pa.binary()) for name in ("north", "south", "west", "east")]))

    return _edges(content)


def agreement_np(mine: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """Per row of ``mine``: whether it fits the edge ``theirs``, clashes with it, or neither.

    Positions without data on either side are skipped. Edges clash if any heights differ, and
    fit if all agree and there is more than one height.
    """
    both = (mine != palette.NO_DATA) & (theirs != palette.NO_DATA)
    clash = (both & (mine != theirs)).any(axis=1)
    low = np.where(both, theirs, np.iinfo(np.int16).max).min(axis=1)
    high = np.where(both, theirs, palette.NO_DATA).max(axis=1)
    return np.where(clash, CLASHES, np.where(low < high, FITS, UNDECIDED))


def edge_agreement(mine: Column, theirs: Column) -> Column:
    """``int``: ``FITS``, ``CLASHES`` or ``UNDECIDED`` for two edges as bytes."""

    @F.arrow_udf("int")
    def _agree(a: pa.Array, b: pa.Array) -> pa.Array:
        read = lambda edge: np.frombuffer(edge.as_py(), np.int16)
        return pa.array([int(agreement_np(read(x)[None], read(y))[0]) for x, y in zip(a, b)], pa.int32())

    return _agree(mine, theirs)


def fitting_rows(edges: np.ndarray, faces: np.ndarray) -> Iterator[tuple[int, int]]:
    """``(edge, face)``: rows of the two tables of edges that fit each other.

    A few heights of each face that differ from its commonest one are compared first. An edge
    that has another height there can't fit, so only few edges are compared whole.
    """
    for j, face in enumerate(faces):
        heights, counts = np.unique(face[face != palette.NO_DATA], return_counts=True)
        if len(heights) < 2:
            continue
        telling = np.flatnonzero((face != palette.NO_DATA) & (face != heights[counts.argmax()]))
        probes = telling[np.linspace(0, len(telling) - 1, _PROBES).astype(int)]
        seen = edges[:, probes]
        near = np.flatnonzero(((seen == face[probes]) | (seen == palette.NO_DATA)).all(axis=1))
        if len(near):
            yield from ((int(i), j) for i in near[agreement_np(edges[near], face) == FITS])
