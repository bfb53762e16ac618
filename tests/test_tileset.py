import datetime as dt
import struct

import pytest
from pyspark.sql import functions as F

from reliefmap import schemas
from reliefmap.functions import png
from reliefmap.operators import locate
from reliefmap.plans import tileset
from reliefmap.sources.tiles import read_tiles

T0 = dt.datetime(2026, 1, 1)


def tile(zoom, x, y, image, path=None, time=None):
    return (zoom, x, y, f"{x},{y}", f"{x},{y},{zoom}", image, path, time)


def tiles(spark, rows):
    return spark.createDataFrame(rows, schemas.TILES)


def images(df):
    return {(r["zoom"], r["x"], r["y"]): bytes(r["image"]) for r in df.collect()}


START = [tile(7, 179, 134, b"A"), tile(7, 180, 90, b"B")]


def test_replace_discards_earlier_zooms(spark, tmp_dir):
    tileset.replace_tileset(tiles(spark, START + [tile(9, 1, 1, b"Z")]), tmp_dir)
    tileset.replace_tileset(tiles(spark, [tile(7, 0, 0, b"C")]), tmp_dir)
    assert images(read_tiles(spark, tmp_dir)) == {(7, 0, 0): b"C"}


def test_replace_with_nothing_leaves_readable_empty_table(spark, tmp_dir):
    tileset.replace_tileset(tiles(spark, START), tmp_dir)
    tileset.replace_tileset(tiles(spark, []), tmp_dir)
    back = read_tiles(spark, tmp_dir)
    assert back.count() == 0 and back.schema == schemas.TILES


def test_zoom_filter_prunes_partitions(spark, tmp_dir):
    tileset.replace_tileset(tiles(spark, START + [tile(9, 179, 134, b"C")]), tmp_dir)
    df = read_tiles(spark, tmp_dir).where(F.col("zoom") == 9)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(zoom" in plan
    assert images(df) == {(9, 179, 134): b"C"}


def test_upsert_replaces_same_key_only(spark):
    merged = tileset.upsert_tiles(tiles(spark, START), tiles(spark, [tile(7, 179, 134, b"C", "/c", T0)]))
    assert images(merged) == {(7, 179, 134): b"C", (7, 180, 90): b"B"}


def test_upsert_twice_changes_nothing(spark):
    incoming = tiles(spark, [tile(7, 179, 134, b"C", "/c", T0)])
    once = tileset.upsert_tiles(tiles(spark, START), incoming)
    twice = tileset.upsert_tiles(once, incoming)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_upsert_other_zoom_does_not_collide(spark):
    merged = tileset.upsert_tiles(tiles(spark, START), tiles(spark, [tile(9, 179, 134, b"C", "/c", T0)]))
    assert images(merged) == {(7, 179, 134): b"A", (7, 180, 90): b"B", (9, 179, 134): b"C"}


def test_upsert_newest_incoming_wins_then_greatest_path(spark):
    later = T0 + dt.timedelta(hours=1)
    incoming = tiles(
        spark,
        [tile(7, 179, 134, b"C", "/c", T0), tile(7, 179, 134, b"D", "/d", later), tile(7, 180, 90, b"E", "/a", T0),
         tile(7, 180, 90, b"F", "/b", T0)],
    )
    merged = tileset.upsert_tiles(tiles(spark, START), incoming)
    assert images(merged) == {(7, 179, 134): b"D", (7, 180, 90): b"F"}


def raster(spark, rows):
    return spark.createDataFrame(rows, schemas.RASTER_FILES)


def heights(values):
    return b"".join(struct.pack(">h", v) for v in values)


def test_build_fails_before_touching_destination(spark, tmp_dir):
    tileset.replace_tileset(tiles(spark, START), tmp_dir)
    bad = raster(spark, [("/d/N44W001.hgt", "N44W001.hgt", T0, 8, heights([1, 2, 3, 4])),
                         ("/d/README.txt", "README.txt", T0, 0, b"")])
    with pytest.raises(locate.UnlocatableRasterError):
        tileset.build_tileset(spark, bad, tmp_dir, side=2)
    assert images(read_tiles(spark, tmp_dir)) == {(7, 179, 134): b"A", (7, 180, 90): b"B"}


def test_build_renders_one_tile_per_cell_from_the_winner(spark, tmp_dir):
    files = raster(
        spark,
        [("/d/1/N44W001.hgt", "N44W001.hgt", T0, 8, heights([300, 0, 0, 0])),
         ("/d/2/n44w001.raw", "n44w001.raw", T0 + dt.timedelta(days=1), 8, heights([0, 0, 0, 0])),
         ("/d/README.txt", "README.txt", T0, 0, b"")],
    )
    out = tileset.build_tileset(spark, files, tmp_dir, side=2, on_invalid="drop")
    rows = out.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["zoom"], r["x"], r["y"], r["row_key"], r["tile_key"], r["path"]) == (
        7, 179, 134, "179,134", "179,134,7", "/d/2/n44w001.raw")
    assert png.decode_rgb(bytes(r["image"])).tobytes().hex().upper() == "08306B"


def test_update_must_write_elsewhere(spark, tmp_dir):
    with pytest.raises(ValueError):
        tileset.update_tileset(spark, tmp_dir, raster(spark, []), tmp_dir + "/")


def test_update_merges_and_reruns_the_same(spark, tmp_dir):
    tileset.replace_tileset(tiles(spark, START + [tile(9, 179, 134, b"Z")]), f"{tmp_dir}/old")
    files = raster(spark, [("/d/N44W001.hgt", "N44W001.hgt", T0, 8, heights([300, 0, 0, 0])),
                           ("/d/N10E010.hgt", "N10E010.hgt", T0, 8, heights([6, 0, 0, 0]))])
    first = tileset.update_tileset(spark, f"{tmp_dir}/old", files, f"{tmp_dir}/new1", side=2)
    got = images(first)
    assert set(got) == {(7, 179, 134), (7, 180, 90), (9, 179, 134), (7, 190, 100)}
    assert got[(7, 180, 90)] == b"B" and got[(9, 179, 134)] == b"Z"
    assert png.decode_rgb(got[(7, 179, 134)]).tobytes().hex().upper() == "FFF5EB"
    second = tileset.update_tileset(spark, f"{tmp_dir}/new1", files, f"{tmp_dir}/new2", side=2)
    assert images(second) == got


def test_build_plan_keeps_content_out_of_exchanges(spark, tmp_dir):
    rows = [(f"/d/{i}/N{i:02d}E001.hgt", f"N{i:02d}E001.hgt", T0, 8, heights([i, 0, 0, 0])) for i in range(20)]
    raster(spark, rows).write.parquet(f"{tmp_dir}/files")
    from reliefmap.sources.rasters import read_raster_table

    built = tileset.built_tiles(read_raster_table(spark, f"{tmp_dir}/files"), side=2)
    plan = built._jdf.queryExecution().executedPlan().toString()
    for exchange in plan.split("Exchange")[1:]:
        assert "content" not in exchange.split("\n")[0]
    assert plan.count("ArrowEvalPython") == 1


def test_check_tile_store_rules_in_order(spark):
    from reliefmap.operators import tile_store

    png_bytes = png.SIGNATURE + b"rest"
    rows = [
        (7, 1, 1, "1,1", "1,1,7", png_bytes, None, None),
        (7, 1, 1, "1,1", "1,1,7b", png_bytes, None, None),
        (7, 2, 2, "2,2", "1,1,7", png_bytes, None, None),
        (7, 360, 5, "360,5", "360,5,7", png_bytes, None, None),
        (7, 3, 3, "3, 3", "3,3,7", png_bytes, None, None),
        (7, 4, 4, "4,4", "4,4,9", png_bytes, None, None),
        (7, 5, 5, "5,5", "5,5,7", b"GIF89a", None, None),
        (7, 6, 6, "6,6", "6,6,7", png_bytes, None, None),
    ]
    got = {(r["tile_key"], r["x"]): r["rule"] for r in tile_store.check_tile_store(tiles(spark, rows)).collect()}
    assert got == {
        ("1,1,7", 1): "duplicate_key",
        ("1,1,7b", 1): "duplicate_key",
        ("1,1,7", 2): "duplicate_key",
        ("360,5,7", 360): "out_of_range",
        ("3,3,7", 3): "row_key",
        ("4,4,9", 4): "tile_key",
        ("5,5,7", 5): "not_png",
    }


def test_undecodable_and_odd_sized_stored_images(spark):
    import numpy as np

    from reliefmap.functions.raster import png_differences
    from reliefmap.operators import tile_store

    # Made-up images: a 2x2 water tile, a 3x3 tile and bytes that are not a PNG.
    water = png.encode_rgb(np.tile(palette_rgb(0), (2, 2, 1)))
    big = png.encode_rgb(np.tile(palette_rgb(9), (3, 3, 1)))
    store = tiles(spark, [tile(7, 1, 1, water), tile(7, 2, 2, big), tile(7, 3, 3, b"\x89PNG broken")])
    got = {(r["tile_key"], r["band"]): r["pixels"] for r in tile_store.stored_tile_band_pixels(store).collect()}
    assert got == {("1,1,7", 0): 4, ("2,2,7", 9): 9, ("3,3,7", None): 0}
    pairs = spark.createDataFrame([(water, water), (water, big), (b"junk", water)], "a binary, b binary")
    diffs = [r[0] for r in pairs.select(png_differences(F.col("a"), F.col("b"))).collect()]
    assert diffs == [0, None, None]


def palette_rgb(band):
    from reliefmap.functions import palette

    return palette.BAND_RGB_NP[band]
