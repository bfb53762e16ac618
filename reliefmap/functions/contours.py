"""Contour lines inside one grid of heights, and lines put together from their pieces.

Heights lie at the corners of squares. A line crosses the side between two heights if one is
above its level and the other is not, and runs through each square from side to side with the
higher ground on its left. Each crossing therefore has one line in and one out, and its number
is the same in every raster that sees it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reliefmap.functions import grid, palette
from reliefmap.functions.raster import DEFAULT_SIDE, decode_np, in_parts, trimmed_np

_LEVELS = 1 << 16
_POINT = pa.struct([("latitude", pa.float64()), ("longitude", pa.float64())])
_PIECE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("line", pa.list_(_POINT))])
_LINE = pa.struct([("closed", pa.bool_()), ("line", pa.list_(_POINT))])
PIECES = "array<struct<start:bigint,end:bigint,line:array<struct<latitude:double,longitude:double>>>>"

# Sides of a square as (row, column, whether the side runs south) of their first height.
NORTH, EAST, SOUTH, WEST = (0, 0, 0), (0, 1, 1), (1, 0, 0), (0, 0, 1)
# From side to side by the corners that are above the level: north-west 1, north-east 2,
# south-east 4, south-west 8.
_RUNS = {
    1: [(WEST, NORTH)],
    2: [(NORTH, EAST)],
    4: [(EAST, SOUTH)],
    8: [(SOUTH, WEST)],
    3: [(WEST, EAST)],
    6: [(NORTH, SOUTH)],
    12: [(EAST, WEST)],
    9: [(SOUTH, NORTH)],
    14: [(NORTH, WEST)],
    13: [(EAST, NORTH)],
    11: [(SOUTH, EAST)],
    7: [(WEST, SOUTH)],
}
# With two opposite corners above it, the line cuts off the low corners if the mean is above it too.
_MEAN_ABOVE = {5: _RUNS[13] + _RUNS[7], 10: _RUNS[14] + _RUNS[11]}
_MEAN_BELOW = {5: _RUNS[1] + _RUNS[4], 10: _RUNS[2] + _RUNS[8]}


def level_of(crossing: Column, interval: int) -> Column:
    """Level of the line through a crossing, from the crossing's number."""
    return ((F.pmod(crossing, F.lit(_LEVELS)) - _LEVELS // 2) * interval).cast("int")


def _runs_np(heights: np.ndarray, interval: int) -> tuple[np.ndarray, np.ndarray]:
    """Crossings joined by each run through a square, as ``(level, row, column, south)`` rows."""
    corners = np.stack([heights[:-1, :-1], heights[:-1, 1:], heights[1:, 1:], heights[1:, :-1]])
    low, high = corners.min(axis=0), corners.max(axis=0)
    whole = low != palette.NO_DATA
    ends = ([], [])
    if not whole.any():
        return np.empty((0, 4), int), np.empty((0, 4), int)
    first = -(-int(low[whole].min()) // interval) * interval
    for level in range(first, int(high[whole].max()), interval):
        rows, columns = np.nonzero(whole & (low <= level) & (high > level))
        around = corners[:, rows, columns].astype(int)
        shape = (around > level).T @ np.array([1, 2, 4, 8])
        above = around.sum(axis=0) > 4 * level
        for chosen, runs in ((above, _RUNS | _MEAN_ABOVE), (~above, _RUNS | _MEAN_BELOW)):
            for code in np.unique(shape[chosen]):
                at = np.flatnonzero(chosen & (shape == code))
                for run in runs[code]:
                    for end, (south, east, down) in zip(ends, run):
                        end.append(np.stack([np.full(len(at), level), rows[at] + south, columns[at] + east, np.full(len(at), down)], axis=1))
    return tuple(np.concatenate(end) if end else np.empty((0, 4), int) for end in ends)


def _follow(after: list[int], heads: list[int]) -> tuple[list[int], list[int]]:
    """Crossings in line order and where each line begins; a closed line ends where it began."""
    order, begins = [], []
    seen = [False] * len(after)
    for head in [*heads, *range(len(after))]:
        if seen[head]:
            continue
        begins.append(len(order))
        at = head
        while at >= 0 and not seen[at]:
            seen[at] = True
            order.append(at)
            at = after[at]
        if at >= 0:
            order.append(at)
    return order, begins


def pieces_np(heights: np.ndarray, lat: int, lng: int, steps: int, interval: int) -> pa.Array:
    """Lines inside a grid whose first height lies at the north-west corner of a cell."""
    into, out = _runs_np(heights, interval)
    ends = np.concatenate([into, out])
    row = ends[:, 1] + (grid.LAT_MAX - lat) * steps
    column = ends[:, 2] + (lng - grid.LNG_MIN) * steps
    place = (row * (grid.GRID_COLUMNS * steps) + column) * 2 + ends[:, 3]
    number, first, index = np.unique(
        place * _LEVELS + ends[:, 0] // interval + _LEVELS // 2, return_index=True, return_inverse=True
    )
    level, r, c, south = ends[first].T
    a = heights[r, c].astype(float)
    b = heights[r + south, c + 1 - south].astype(float)
    part = (level - a) / (b - a)
    latitude = grid.LAT_MAX + 1 - (row[first] + part * south) / steps
    longitude = grid.LNG_MIN + (column[first] + part * (1 - south)) / steps

    after = np.full(len(number), -1)
    after[index[: len(into)]] = index[len(into) :]
    heads = np.setdiff1d(np.arange(len(number)), index[len(into) :])
    order, begins = _follow(after.tolist(), heads.tolist())
    order, begins = np.array(order, int), np.array([*begins, len(order)], int)
    points = pa.StructArray.from_arrays([pa.array(latitude[order]), pa.array(longitude[order])], fields=list(_POINT))
    lines = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), points)
    starts, stops = number[order[begins[:-1]]], number[order[begins[1:] - 1]]
    return pa.StructArray.from_arrays([pa.array(starts), pa.array(stops), lines], fields=list(_PIECE))


def _lists(items: list[pa.Array], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, items)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.concat_arrays([pa.array([], kind), *items]))


def inner_lines(content: Column, lat: Column, lng: Column, interval: int, side: int = DEFAULT_SIDE) -> Column:
    """Pieces of contour lines between the pixels of one raster's tile."""

    def trace(blobs: pa.Array, lats: pa.Array, lngs: pa.Array) -> pa.Array:
        grids = (trimmed_np(decode_np(b.as_py(), side), side) for b in blobs)
        places = zip(grids, lats.to_pylist(), lngs.to_pylist())
        return _lists([pieces_np(g, y, x, side - 1, interval) for g, y, x in places], _PIECE)

    @F.arrow_udf(PIECES)
    def _trace(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return in_parts(batches, trace)

    return _trace(content, lat, lng)


def seam_lines(borders: Column, lat: Column, lng: Column, interval: int, side: int = DEFAULT_SIDE) -> Column:
    """Pieces of contour lines between a tile and its neighbours to the east and south.

    ``borders`` has the tile's own last row and column (``south``, ``east``), the facing ones of its
    neighbours (``next_south``, ``next_east``) and the first row of the tile south-east (``corner``),
    each null if there is no raster.
    """
    steps = side - 1

    def joined(b: dict) -> np.ndarray:
        heights = np.full((side, side), palette.NO_DATA, np.int16)
        for name, place in (
            ("south", np.s_[steps - 1, :steps]),
            ("east", np.s_[:steps, steps - 1]),
            ("next_south", np.s_[steps, :steps]),
            ("next_east", np.s_[:steps, steps]),
        ):
            if b[name] is not None:
                heights[place] = np.frombuffer(b[name], np.int16)
        if b["corner"] is not None:
            heights[steps, steps] = np.frombuffer(b["corner"], np.int16)[0]
        return heights

    def trace(rows: pa.Array, lats: pa.Array, lngs: pa.Array) -> pa.Array:
        places = zip(rows, lats.to_pylist(), lngs.to_pylist())
        return _lists([pieces_np(joined(b.as_py()), y, x, steps, interval) for b, y, x in places], _PIECE)

    @F.arrow_udf(PIECES)
    def _trace(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return in_parts(batches, trace)

    return _trace(borders, lat, lng)


def whole_line(pieces: Column) -> Column:
    """``struct<closed, line>``: the pieces of one line put in order, each crossing once."""

    def join(parts: pa.Array) -> tuple[bool, pa.Array]:
        starts, ends = parts.field("start").to_pylist(), parts.field("end").to_pylist()
        at = {start: i for i, start in enumerate(starts)}
        open_starts = at.keys() - set(ends)
        key = min(open_starts or at)
        order = []
        while key in at:
            order.append(at.pop(key))
            key = ends[order[-1]]
        lines = parts.field("line").take(pa.array(order))
        keep = np.ones(len(lines.flatten()), bool)
        begins = np.cumsum([0, *lines.value_lengths().to_pylist()])[:-1]
        keep[begins[1:] if open_starts else begins] = False  # a piece begins where the one before ends
        return not open_starts, lines.flatten().filter(pa.array(keep))

    def join_all(groups: pa.Array) -> pa.Array:
        lines = [join(group.values) for group in groups]
        closed = pa.array([c for c, _ in lines], pa.bool_())
        return pa.StructArray.from_arrays([closed, _lists([line for _, line in lines], _POINT)], fields=list(_LINE))

    @F.arrow_udf("struct<closed:boolean,line:array<struct<latitude:double,longitude:double>>>")
    def _join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_parts(batches, join_all)

    return _join(pieces)
