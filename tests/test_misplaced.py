"""Rasters with another cell's heights, against a version that tries every cell."""

import random

import numpy as np

from reliefmap.functions.palette import NO_DATA
from reliefmap.operators.misplaced import misplaced_rasters
from tests.test_map_layers import SIDE, deliveries

STEPS = {"north": (1, 0, "south"), "south": (-1, 0, "north"), "west": (0, -1, "east"), "east": (0, 1, "west")}


def edge(grid, side):
    return {"north": grid[0], "south": grid[-1], "west": grid[:, 0], "east": grid[:, -1]}[side]


def judge(grids, own, lat, lng):
    fits = clashes = 0
    for side, (north, east, facing) in STEPS.items():
        there = (lat + north, lng + east)
        if there not in grids or there == own:
            continue
        pairs = [(a, b) for a, b in zip(edge(grids[own], side), edge(grids[there], facing)) if NO_DATA not in (a, b)]
        if any(a != b for a, b in pairs):
            clashes += 1
        elif len({a for a, _ in pairs}) > 1:
            fits += 1
    return fits, clashes


def expected(grids):
    out = {}
    for own in grids:
        fits, clashes = judge(grids, own, *own)
        if fits or clashes < 2:
            continue
        near = {(lat + a, lng + b) for lat, lng in grids for a, b, _ in STEPS.values()} - {own}
        near = {(lat, lng) for lat, lng in near if -90 <= lat <= 89 and -180 <= lng <= 179}
        scored = [(*judge(grids, own, *cell), cell) for cell in near]
        homes = [(-f, cell) for f, c, cell in scored if f >= 2 and c < f]
        out[own] = min(homes)[1] if homes else (None, None)
    return out


def world(rng, south, west, rows, columns, high):
    """Made-up terrain cut into rasters that share their edges, with some gaps in it."""
    step = SIDE - 1
    land = np.array([[rng.randint(0, high) for _ in range(columns * step + 1)] for _ in range(rows * step + 1)])
    cells = {}
    for r in range(rows):
        for c in range(columns):
            cut = land[r * step : r * step + SIDE, c * step : c * step + SIDE].copy()
            if rng.random() < 0.3:
                cut[rng.randrange(SIDE), :] = NO_DATA
            cells[(south + rows - 1 - r, west + c)] = cut
    return cells


def test_swapped_rasters_are_sent_home(spark):
    rng = random.Random(5)
    for south, west, high in [(40, 5, 300), (85, 175, 300), (-90, -180, 2)]:
        grids = world(rng, south, west, 5, 5, high)
        a, b, c = (south + 1, west + 1), (south + 3, west + 3), (south + 3, west + 1)
        grids[a], grids[b] = grids[b], grids[a]
        grids[c] = grids[(south, west)].copy()  # a copy whose own cell is taken
        files = deliveries(spark, [(*cell, grid.reshape(-1).tolist()) for cell, grid in grids.items()])
        got = {(r.lat, r.lng): (r.home_lat, r.home_lng) for r in misplaced_rasters(files, SIDE).collect()}
        assert got == expected(grids)
        if high > 100:
            assert got[a] == b and got[b] == a


def test_nothing_to_compare(spark):
    flat = [0] * SIDE * SIDE
    files = deliveries(spark, [(0, 0, flat), (0, 1, flat), (1, 0, b"\x01"), (5, 5, list(range(25)))])
    assert misplaced_rasters(files, SIDE).count() == 0
    assert misplaced_rasters(files.limit(0), SIDE).count() == 0
