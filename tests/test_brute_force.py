"""Jobs checked against brute-force versions on small made-up inputs."""

import datetime as dt
import random

from reliefmap import schemas
from reliefmap.operators import regions, request_log, tile_store

T0 = dt.datetime(2026, 9, 1)


def test_regions_match_flood_fill(spark):
    rng = random.Random(5)
    cells = {(rng.randint(-3, 3), rng.choice([-180, -179, 178, 179, 0, 1, 2, 3])) for _ in range(40)}
    cells |= {(89, 5), (88, 5), (-90, 7)}
    df = spark.createDataFrame(sorted(cells), "lat int, lng int")
    got = {(r["lat"], r["lng"]): r["label"] for r in regions.component_labels(df).collect()}

    def neighbours(c):
        lat, lng = c
        east = -180 if lng == 179 else lng + 1
        west = 179 if lng == -180 else lng - 1
        return [(lat + 1, lng), (lat - 1, lng), (lat, east), (lat, west)]

    seen, want = set(), {}
    for c in sorted(cells):
        if c in seen:
            continue
        stack, comp = [c], []
        seen.add(c)
        while stack:
            cur = stack.pop()
            comp.append(cur)
            for nb in neighbours(cur):
                if nb in cells and nb not in seen:
                    seen.add(nb)
                    stack.append(nb)
        least = min(comp)
        label = (least[0] + 90) * 360 + (least[1] + 180)
        for m in comp:
            want[m] = label
    assert got == want


def _log(spark, rows):
    return spark.createDataFrame(rows, schemas.REQUESTS)


def test_split_visits_matches_sequential_scan(spark):
    rng = random.Random(11)
    rows, rid = [], 0
    for s in range(6):
        t = T0 + dt.timedelta(minutes=rng.randint(0, 500))
        for _ in range(rng.randint(1, 40)):
            t += dt.timedelta(minutes=rng.choice([0, 1, 5, 29, 30, 31, 90, 300]))
            rid += 1
            rows.append((rid, t, t, f"s{s}", "/api.tiles/7/1/1", None))
    rows.append((rid + 1, None, T0, "s0", "/x", None))
    rows.append((rid + 2, T0, T0, None, "/x", None))
    rows += rows[:5]
    got = {(r["session_id"], r["visit"]): (r["start_at"], r["end_at"], r["requests"])
           for r in request_log.split_visits(_log(spark, rows), bucket_minutes=17).collect()}
    want = {}
    by_session = {}
    for r in {x[0]: x for x in rows}.values():
        if r[1] is not None and r[3] is not None:
            by_session.setdefault(r[3], []).append((r[1], r[0]))
    for s, items in by_session.items():
        visit, prev = 0, None
        for t, _ in sorted(items):
            if prev is None or (t - prev) >= dt.timedelta(minutes=30):
                visit += 1
                want[(s, visit)] = [t, t, 0]
            want[(s, visit)][1] = t
            want[(s, visit)][2] += 1
            prev = t
    assert got == {k: tuple(v) for k, v in want.items()}


def test_nearest_stored_tile_matches_all_pairs(spark):
    rng = random.Random(2)
    stored = {(rng.randint(0, 359), rng.randint(0, 179)) for _ in range(25)} | {(0, 0), (359, 90)}
    store = spark.createDataFrame(
        [(7, x, y, f"{x},{y}", f"{x},{y},7", b"\x89PNG", None, None) for x, y in stored], schemas.TILES
    )
    asked = [(rng.randint(0, 359), rng.randint(1, 180)) for _ in range(60)] + [(5, 180), (358, 90)]
    log = _log(spark, [(i, T0, T0, "s", f"/api.tiles/7/{x}/{y}", None) for i, (x, y) in enumerate(asked)])
    got = {r["tile_key"]: (r["near_key"], r["distance"]) for r in tile_store.nearest_stored_tile(log, store).collect()}
    want = {}
    for x, qy in asked:
        y = 180 - qy
        key = f"{x},{y},7"
        if (x, y) in stored or not 0 <= y <= 179:
            continue
        best = min(
            (max(abs(cy - y), min(abs(cx - x), 360 - abs(cx - x))), cy, cx) for cx, cy in stored
        )
        want[key] = (f"{best[2]},{best[1]},7", best[0])
    assert got == want


def test_changed_pixels_match_numpy(spark):
    import numpy as np

    from reliefmap import jobs
    from reliefmap.functions import palette, png
    from reliefmap.functions.raster import decode_np, trimmed_np
    from reliefmap.operators import locate
    from tests.conftest import data_dir

    tables = data_dir("sf0.1")
    side = jobs.TABLE_SIDE
    files = jobs.dem_files(spark, tables)
    content = {r["path"]: bytes(r["content"]) for r in files.select("path", "content").collect()}
    winners = {(r["lat"], r["lng"]): r["path"] for r in locate.latest_per_cell(files).collect()}
    want = {}
    for r in jobs.tile_table(spark, tables).where("zoom = 7").collect():
        path = winners.get((r["y"] - 90, r["x"] - 180))
        if path is None:
            continue
        new = palette.rgb_np(trimmed_np(decode_np(content[path], side), side))
        old = png.decode_rgb(bytes(r["image"]))
        n = (side - 1) ** 2
        changed = int((old != new).any(axis=2).sum()) if old is not None and old.shape == new.shape else n
        want[r["tile_key"]] = (path, changed)
    got = {r["tile_key"]: (r["new_path"], r["changed"]) for r in jobs.changed_pixels_per_tile(spark, tables).collect()}
    assert want and got == want
    assert np is not None


def test_stored_band_pixels_match_numpy(spark):
    import numpy as np

    from reliefmap import jobs
    from reliefmap.functions import palette, png
    from tests.conftest import data_dir

    tables = data_dir("odd")
    want = {}
    for r in jobs.tile_table(spark, tables).collect():
        rgb = png.decode_rgb(bytes(r["image"]))
        if rgb is None:
            want[(r["tile_key"], None)] = 0
            continue
        packed = (rgb[..., 0].astype(np.int64) << 16) | (rgb[..., 1].astype(np.int64) << 8) | rgb[..., 2]
        lookup = {c: b for b, c in enumerate(palette.BAND_COLOURS_INT)}
        values, counts = np.unique(packed, return_counts=True)
        for v, c in zip(values.tolist(), counts.tolist()):
            band = lookup.get(v, -1)
            want[(r["tile_key"], band)] = want.get((r["tile_key"], band), 0) + c
    got = {(r["tile_key"], r["band"]): r["pixels"] for r in jobs.stored_tile_band_pixels(spark, tables).collect()}
    assert got == want


def test_tile_records_pixels_match_numpy(spark):
    from reliefmap import jobs
    from reliefmap.functions import palette, png
    from reliefmap.functions.raster import decode_np, trimmed_np
    from tests.conftest import data_dir

    tables = data_dir("sf0.01")
    side = jobs.TABLE_SIDE
    content = {r["path"]: bytes(r["content"]) for r in jobs.dem_files(spark, tables).collect()}
    rows = jobs.tile_records(spark, tables).collect()
    assert rows
    for r in rows:
        want = palette.rgb_np(trimmed_np(decode_np(content[r["path"]], side), side))
        assert (png.decode_rgb(bytes(r["image"])) == want).all()
        assert r["row_key"] == f"{r['x']},{r['y']}" and r["tile_key"] == f"{r['x']},{r['y']},7"


def test_ranked_running_sum_matches_sorted_scan(spark):
    from pyspark.sql import functions as F

    from reliefmap.operators.common import ranked_running_sum

    rng = random.Random(9)
    rows = [(f"k{i:03d}", rng.choice([1, 2, 2, 3, 5, 8])) for i in range(300)]
    df = spark.createDataFrame(rows, "key string, n bigint")
    for parts in (1, 7, 64):
        got = {r["key"]: (r["rank"], r["cum"]) for r in
               ranked_running_sum(df, [F.col("n").desc(), F.col("key").asc()], "n", parts).collect()}
        want, cum = {}, 0
        for rank, (key, n) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1):
            cum += n
            want[key] = (rank, cum)
        assert got == want
