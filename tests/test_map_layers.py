"""Web-map squares, point heights, void patching and hill shading against per-pixel versions."""

import datetime as dt
import math
import random
import struct

import numpy as np
import pytest

from reliefmap.functions import palette, png
from reliefmap.functions.shading import shade_np
from reliefmap.operators.points import elevations_at_points
from reliefmap.operators.voids import patch_raster_voids
from reliefmap.operators.webmap import web_map_tiles
from reliefmap.plans import tileset
from tests.test_tileset import heights, raster

T0 = dt.datetime(2026, 1, 1)
SIDE = 5


def name(lat, lng):
    return f"{'S' if lat < 0 else 'N'}{abs(lat):02d}{'W' if lng < 0 else 'E'}{abs(lng):03d}.hgt"


def deliveries(spark, grids):
    """Raster rows of ``(lat, lng, heights)``, each a day after the one before."""
    rows = []
    for i, (lat, lng, values) in enumerate(grids):
        content = values if isinstance(values, bytes) else heights(values)
        rows.append((f"/{i:03d}/{name(lat, lng)}", name(lat, lng), T0 + dt.timedelta(days=i), len(content), content))
    return raster(spark, rows)


def random_grid(rng, low=-50, high=400, void=0.0):
    return [-32768 if rng.random() < void else rng.randint(low, high) for _ in range(SIDE * SIDE)]


def sample(grid, r, c):
    return grid[r * SIDE + c]


def test_web_map_pixels(spark):
    rng = random.Random(3)
    places = [(0, 0), (0, 1), (-1, 0), (-1, -1), (84, 179), (85, -180), (89, 3), (-90, 3), (60, 10), (61, 10)]
    grids = {place: random_grid(rng, void=0.05) for place in places}
    old = [(0, 0, random_grid(rng))]
    files = deliveries(spark, old + [(*place, grid) for place, grid in grids.items()])
    zooms = [0, 1, 3, 7, 9]
    got = {(r.zoom, r.x, r.y): png.decode_rgb(bytes(r.image)) for r in web_map_tiles(files, zooms, SIDE).collect()}
    assert all(image.shape == (256, 256, 3) for image in got.values())
    covered = set()
    for zoom in zooms:
        size = 256 << zoom
        rows, columns = {}, {}  # pixels of the cells' rows and columns, found by trying every pixel
        for k in range(size):
            longitude = 360 * (k + 0.5) / size - 180
            latitude = math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * (k + 0.5) / size))))
            columns.setdefault(math.floor(longitude), []).append((k, longitude))
            rows.setdefault(math.floor(latitude), []).append((k, latitude))
        for (lat, lng), grid in grids.items():
            for j, latitude in rows.get(lat, []):
                for i, longitude in columns.get(lng, []):
                    key = (zoom, i // 256, j // 256)
                    covered.add(key)
                    if (i + 3 * j) % 17 and zoom > 3:
                        continue  # the largest zooms have millions of pixels
                    h = sample(grid, round((lat + 1 - latitude) * (SIDE - 1)), round((longitude - lng) * (SIDE - 1)))
                    assert tuple(got[key][j % 256, i % 256]) == tuple(palette.rgb_np(np.int16(h))), (key, i, j)
    assert covered == set(got)
    drawn = (got[(0, 0, 0)] != palette.BAND_RGB_NP[palette.WATER_BAND]).any(axis=2).sum()
    assert drawn <= len(places)  # the rest of the world is water


def test_web_map_of_nothing(spark):
    assert web_map_tiles(raster(spark, []), [0, 1], SIDE).count() == 0


def test_point_heights(spark):
    rng = random.Random(8)
    grids = {(lat, lng): random_grid(rng, void=0.1) for lat, lng in [(10, 20), (10, 21), (-90, -180)]}
    files = deliveries(spark, [(*place, grid) for place, grid in grids.items()])
    asked = [(i, rng.choice([10, 11, -90]) + rng.random(), rng.choice([20, 21, -180]) + rng.random()) for i in range(500)]
    asked += [(500, 10.0, 20.0), (501, 11.0, 20.0), (502, None, 20.0), (503, 90.0, 180.0), (504, 10.25, 20.5)] + [asked[0]] * 40
    points = spark.createDataFrame(asked, "height_of long, latitude double, longitude double")
    for group in (7, 10_000):
        got = elevations_at_points(points, files, SIDE, points_per_decode=group).collect()
        assert len(got) == len(asked)
        found = {r.height_of: r.height for r in got}
        for i, latitude, longitude in asked:
            grid = None if latitude is None else grids.get((math.floor(latitude), math.floor(longitude)))
            if grid is None:
                assert found[i] is None
                continue
            down = (1 - latitude % 1) * (SIDE - 1)
            right = longitude % 1 * (SIDE - 1)
            r, c = min(int(down), SIDE - 2), min(int(right), SIDE - 2)
            corners = [sample(grid, r + a, c + b) for a in (0, 1) for b in (0, 1)]
            if -32768 in corners:
                assert found[i] is None
                continue
            top = corners[0] + (right - c) * (corners[1] - corners[0])
            bottom = corners[2] + (right - c) * (corners[3] - corners[2])
            assert found[i] == pytest.approx(top + (down - r) * (bottom - top), abs=1e-6)


@pytest.mark.parametrize("per_merge", [2, 3, 32])
def test_voids_are_filled_from_the_newest_version_with_data(spark, per_merge):
    rng = random.Random(per_merge)
    versions = [(1, 1, random_grid(rng, void=0.8)) for _ in range(11)]
    versions += [(2, 2, random_grid(rng, void=0.5)), (3, 3, random_grid(rng, void=0.5)), (3, 3, random_grid(rng))]
    short = [(1, 1, b"\x00"), (4, 4, heights([1] * 7))]
    files = deliveries(spark, versions + short)
    got = {(r.lat, r.lng): r for r in patch_raster_voids(files, SIDE, per_merge).collect()}
    assert set(got) == {(1, 1), (2, 2), (3, 3)}
    for place, row in got.items():
        grids = [(i, g) for i, (lat, lng, g) in enumerate(versions) if (lat, lng) == place][::-1]
        want = [next((g[p] for _, g in grids if g[p] != -32768), -32768) for p in range(SIDE * SIDE)]
        assert list(struct.unpack(f">{SIDE * SIDE}h", row.content)) == want
        assert row.path.startswith(f"/{grids[0][0]:03d}/") and row.voids == want.count(-32768)
        assert row.patched == grids[0][1].count(-32768) - row.voids


def test_hill_shading(spark, tmp_dir):
    rng = random.Random(2)
    grids = {(45, 6): random_grid(rng, 0, 9000, 0.1), (-90, 0): random_grid(rng, 0, 30_000)}
    files = deliveries(spark, [(*place, grid) for place, grid in grids.items()])
    built = tileset.build_shaded_tiles(spark, files, tmp_dir, side=SIDE).collect()
    assert len(built) == 2
    for row in built:
        lat, grid = row.y - 90, grids[(row.y - 90, row.x - 180)]
        image = png.decode_rgb(bytes(row.image)).astype(int)
        s = 111320 / (SIDE - 1)
        t = s * math.cos(math.radians(lat + 0.5))
        for r in range(SIDE - 1):
            for c in range(SIDE - 1):
                a, b, d, e = (sample(grid, r + i, c + j) for i in (0, 1) for j in (0, 1))
                p, q = (b + e - a - d) / (2 * t), (a + b - d - e) / (2 * s)
                light = max(0, (p / 2 - q / 2 + math.sqrt(0.5)) / math.sqrt(1 + p * p + q * q))
                if -32768 in (a, b, d, e):
                    light = math.sqrt(0.5)
                assert np.abs(image[r, c] - light * palette.rgb_np(np.int16(a))).max() <= 1


def test_slopes_facing_the_light_are_brighter():
    slope = np.add.outer(np.arange(4), np.arange(4)).astype(np.int16) * 5_000
    facing, away = shade_np(slope, 0), shade_np(slope[::-1, ::-1], 0)
    assert (facing > away).all() and shade_np(np.zeros((4, 4), np.int16), 0) == pytest.approx(math.sqrt(0.5))


@pytest.mark.parametrize("seed", range(3))
def test_sea_matches_one_flood_over_all_cells(spark, tmp_dir, seed):
    rng = random.Random(seed)
    edge = SIDE - 1
    places = {(lat, lng) for lat in (-90, -89, 0, 1, 2, 88, 89) for lng in (-180, -179, 178, 179)}
    places = sorted(places - {(1, 179)} if seed else places | {(lat, lng) for lat in range(-3, 4) for lng in (5, 6, 7)})
    grids = {place: [rng.choice([-32768, -3, 0, 0, -9, 2, 7, 300]) for _ in range(SIDE * SIDE)] for place in places}
    pixels = {}  # north to south and west to east over the whole globe
    for (lat, lng), grid in grids.items():
        for r in range(edge):
            for c in range(edge):
                pixels[((89 - lat) * edge + r, (lng + 180) * edge + c)] = sample(grid, r, c)

    def around(row, column):
        beside = [(row, (column + 1) % (360 * edge)), (row, (column - 1) % (360 * edge)), (row + 1, column), (row - 1, column)]
        return [(r, c) for r, c in beside if 0 <= r < 180 * edge]

    low = {p for p, h in pixels.items() if -32768 < h <= 0}
    queue = [p for p in low if any(q not in pixels for q in around(*p))]
    sea = set(queue)
    while queue:
        for q in around(*queue.pop()):
            if q in low and q not in sea:
                sea.add(q)
                queue.append(q)
    files = deliveries(spark, [(*place, grid) for place, grid in grids.items()])
    got = tileset.build_coast_tiles(spark, files, tmp_dir, side=SIDE).collect()
    assert len(got) == len(grids) and 0 < len(sea) < len(low)
    for row in got:
        lat, lng = row.y - 90, row.x - 180
        image, counts = png.decode_rgb(bytes(row.image)), [0, 0]
        for r in range(edge):
            for c in range(edge):
                p = ((89 - lat) * edge + r, (lng + 180) * edge + c)
                is_low_land = -32768 < pixels[p] <= 5 and p not in sea
                counts[0] += p in sea
                counts[1] += is_low_land
                assert tuple(image[r, c]) == tuple(palette.rgb_np(np.int16(6 if is_low_land else pixels[p])))
        assert counts == [row.sea, row.low_land]


def test_parts_of_a_spiral():
    from reliefmap.functions.coast import label_np

    spiral = np.array([list(row) for row in ["#######", "......#", "#####.#", "#...#.#", "#.###.#", "#.....#", "#######"]]) == "#"
    assert label_np(spiral).max() == 1 and (label_np(spiral)[~spiral] == 0).all()
    assert len(np.unique(label_np(np.eye(5, dtype=bool)))) == 6
    assert label_np(np.zeros((3, 3), bool)).max() == 0
