"""Contour lines against a version that walks one joined grid, square by square."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reliefmap.functions import contours
from reliefmap.functions.palette import NO_DATA
from reliefmap.operators.contours import contour_lines
from tests.test_map_layers import SIDE, deliveries, random_grid

STEPS = SIDE - 1


def joined(grids):
    """Heights by global row (from north) and column (from west)."""
    return {
        ((89 - lat) * STEPS + r, (lng + 180) * STEPS + c): values[r * SIDE + c]
        for (lat, lng), values in grids.items()
        for r in range(STEPS)
        for c in range(STEPS)
    }


def expected(grids, interval):
    heights = joined(grids)
    links = defaultdict(set)
    for (r, c), nw in heights.items():
        corners = [(r, c), (r, c + 1), (r + 1, c + 1), (r + 1, c)]
        values = [heights.get(p, NO_DATA) for p in corners]
        if NO_DATA in values:
            continue
        for level in range(-(-min(values) // interval) * interval, max(values), interval):
            sides = [frozenset((corners[i], corners[(i + 1) % 4])) for i in range(4)]
            crossed = [i for i in range(4) if (values[i] > level) != (values[(i + 1) % 4] > level)]
            pairs = [crossed]
            if len(crossed) == 4:
                cut_high = sum(values) <= 4 * level
                pairs = [(i - 1, i) for i in range(4) if (values[i] > level) == cut_high]
            for i, j in pairs:
                links[(level, sides[i])].add((level, sides[j]))
                links[(level, sides[j])].add((level, sides[i]))

    def point(node):
        level, side = node
        (r0, c0), (r1, c1) = sorted(side, key=heights.get)
        part = (level - heights[r0, c0]) / (heights[r1, c1] - heights[r0, c0])
        return 90 - (r0 + part * (r1 - r0)) / STEPS, -180 + (c0 + part * (c1 - c0)) / STEPS

    lines, seen = [], set()
    for start in sorted(links, key=lambda n: len(links[n])):  # open ends first
        if start in seen:
            continue
        line, at = [], start
        while at:
            seen.add(at)
            line.append(at)
            at = next((n for n in links[at] if n not in seen), None)
        closed = len(links[start]) == 2
        lines.append(described(start[0], closed, [point(n) for n in line]))
    return Counter(lines)


def described(level, closed, points):
    """A line whichever way round it is listed, and wherever a closed one begins."""
    points = [(round(a, 9), round(b, 9)) for a, b in points]
    steps = list(zip(points, points[1:])) + ([(points[-1], points[0])] if closed else [])
    return level, closed, len(points), tuple(sorted(tuple(sorted(s)) for s in steps))


@pytest.mark.parametrize("low, high, interval, void", [(0, 400, 100, 0.0), (-90, 30, 20, 0.06), (0, 3, 1, 0.02)])
def test_lines_match_one_joined_grid(spark, low, high, interval, void):
    rng = random.Random(high)
    places = [(lat, lng) for lat in (44, 45, 46) for lng in (-1, 0, 1)] + [(0, 179), (0, -180), (89, 5), (-90, 5)]
    places.remove((46, 1))
    grids = {place: random_grid(rng, low, high, void) for place in places}
    rows = contour_lines(deliveries(spark, [(*p, g) for p, g in grids.items()]), interval, SIDE).collect()
    got = Counter(described(r.level, r.closed, [tuple(p) for p in r.line]) for r in rows)
    assert got == expected(grids, interval)
    for r in rows:
        assert r.crossings == len(r.line) and r.south == min(p.latitude for p in r.line)
        assert (r.north, r.west, r.east) == (
            max(p.latitude for p in r.line),
            min(p.longitude for p in r.line),
            max(p.longitude for p in r.line),
        )


def test_a_hill_across_four_cells(spark):
    flat = [0] * SIDE * SIDE
    hill = list(flat)
    hill[0] = 250  # the north-west pixel of the south-east cell
    rows = contour_lines(deliveries(spark, [(1, 0, flat), (1, 1, flat), (0, 0, flat), (0, 1, hill)]), 100, SIDE).collect()
    assert sorted((r.level, r.closed, r.crossings) for r in rows) == [(0, True, 4), (100, True, 4), (200, True, 4)]


def test_no_lines(spark):
    files = deliveries(spark, [(0, 0, [7] * SIDE * SIDE), (0, 1, b"")])
    assert contour_lines(files.where("name like 'N00E000%'"), 100, SIDE).count() == 0
    assert contour_lines(files.limit(0), 100, SIDE).count() == 0


def test_lines_leave_a_large_batch_in_parts(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(F, "arrow_udf", lambda kind: lambda step: lambda *columns: steps.append(step))
    column, side = F.col("c"), 301
    contours.inner_lines(column, column, column, 100, side)
    contours.seam_lines(column, column, column, 100, side)
    contours.whole_line(column)
    n = 900
    edge = bytes(2 * (side - 1))
    names = ("south", "east", "next_south", "next_east", "corner")
    line = [{"latitude": 0.0, "longitude": float(i)} for i in range(100)]
    pieces = pa.array([[(i, i + 1, line)] for i in range(n)], pa.list_(contours._PIECE))
    places = pa.array([0] * n), pa.array([0] * n)
    rasters = pa.array([bytes(2 * side * side)] * 20), places[0][:20], places[1][:20]
    seams = pa.array([dict.fromkeys(names, edge)] * n), *places
    for step, batch, rows in zip(steps, (rasters, seams, pieces), (20, n, n)):
        sizes = [len(part) for part in step(iter([batch]))]
        assert sum(sizes) == rows
        assert max(sizes) < rows
