import hashlib
import os
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reliefmap import schemas
from reliefmap.functions import palette, png, raster
from reliefmap.functions.raster import decode_np, render_np
from reliefmap.operators import rasters, terrain
from reliefmap.sources.rasters import scan_rasters

DECODE_CASES = [
    ("7FFFFFFF00800100", [32767, -1, 128, 256], True),
    ("8000000000FA00FB", [-32768, 0, 250, 251], True),
    ("00FB", [251, 0, 0, 0], False),
    ("00FB8000FF", [251, -32768, 0, 0], False),
    ("7FFFFFFF00800100ABCD", [32767, -1, 128, 256], False),
    ("", [0, 0, 0, 0], False),
]

BAND_RANGES = [
    (-32768, 5, 32774), (6, 10, 5), (11, 25, 15), (26, 50, 25), (51, 150, 100),
    (151, 175, 25), (176, 200, 25), (201, 225, 25), (226, 250, 25), (251, 32767, 32517),
]


def blob_files(spark, blobs):
    rows = [(f"/d/{i}/N44W001.hgt", "N44W001.hgt", None, len(b), b) for i, b in enumerate(blobs)]
    return spark.createDataFrame(rows, schemas.RASTER_FILES)


def test_decode_cases(spark):
    df = blob_files(spark, [bytes.fromhex(h) for h, _, _ in DECODE_CASES])
    got = {r["path"]: (list(r["heights"]), r["is_complete"]) for r in rasters.decode_elevations(df, 2).collect()}
    for i, (_, heights, complete) in enumerate(DECODE_CASES):
        assert got[f"/d/{i}/N44W001.hgt"] == (heights, complete)


def test_every_height_band_native_and_numpy_agree(spark):
    df = spark.range(-32768, 32768).select(F.col("id").cast("smallint").alias("h"))
    banded = df.select("h", palette.band_column(F.col("h")).alias("b")).toPandas()
    numpy_bands = palette.bands_np(banded["h"].to_numpy(dtype=np.int16))
    assert (banded["b"].to_numpy() == numpy_bands).all()
    for band, (lo, hi, count) in enumerate(BAND_RANGES):
        sel = banded[banded["b"] == band]
        assert (int(sel["h"].min()), int(sel["h"].max()), len(sel)) == (lo, hi, count)


def test_classify_colours(spark):
    heights = [-32768, 5, 6, 10, 11, 25, 26, 50, 51, 150, 151, 175, 176, 200, 201, 225, 226, 250, 251, 32767]
    blob = b"".join(struct.pack(">h", h) for h in heights)
    # side 5 would need 25 samples; pad with a 5-sample tail of height 0
    df = blob_files(spark, [blob])
    row = rasters.classify_relief(df, 5).collect()[0]
    want = [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6, 7, 7, 8, 8, 9, 9] + [0] * 5
    assert list(row["bands"]) == want
    assert list(row["colours"]) == [palette.BAND_COLOURS_INT[b] for b in want]


def test_trim_small(spark):
    blob = b"".join(struct.pack(">h", h) for h in range(9))
    row = rasters.trim_overlap(blob_files(spark, [blob]), 3).collect()[0]
    assert list(row["heights"]) == [0, 1, 3, 4]


def test_raster_completeness(spark):
    blobs = [bytes.fromhex("80008000"), bytes.fromhex("8000"), b"", bytes.fromhex("800080008000800080")]
    got = {r["path"]: (r["is_complete"], r["samples"], r["voids"]) for r in rasters.raster_completeness(blob_files(spark, blobs), 2).collect()}
    assert got["/d/0/N44W001.hgt"] == (False, 2, 2)
    assert got["/d/1/N44W001.hgt"] == (False, 1, 1)
    assert got["/d/2/N44W001.hgt"] == (False, 0, 0)
    assert got["/d/3/N44W001.hgt"] == (False, 4, 4)


def ramp_file(folder: str) -> str:
    side = 1201
    r, c = np.meshgrid(np.arange(side), np.arange(side), indexing="ij")
    heights = ((r + 2 * c) % 320 - 20).astype(">i2")
    path = os.path.join(folder, "N44W001.hgt")
    with open(path, "wb") as fh:
        fh.write(heights.tobytes())
    return path


def test_full_size_ramp_renders_expected_pixels(spark, tmp_dir):
    path = ramp_file(tmp_dir)
    data = open(path, "rb").read()
    assert len(data) == 2_884_802
    assert hashlib.sha256(data).hexdigest() == "f0b811e565035e7a2da1ae378557f8f2dad8e4b162e81bb4cf25dca54570ab33"
    assert int(decode_np(data, 1201).astype(np.int64).sum()) == 201_467_060
    files = scan_rasters(spark, tmp_dir, "*.hgt", layout="files")
    row = rasters.render_tiles(files, 1201).collect()[0]
    image = bytes(row["image"])
    assert image[:8] == png.SIGNATURE
    assert struct.unpack(">IIBB", image[16:26]) == (1200, 1200, 8, 2)
    rgb = png.decode_rgb(image)
    assert hashlib.sha256(rgb.tobytes()).hexdigest() == "a4c847bf33fe5382d9e521009590b8cf7c5dba6db2f0f97d2394aaf01faefa27"
    packed = (rgb[..., 0].astype(np.int64) << 16) | (rgb[..., 1].astype(np.int64) << 8) | rgb[..., 2]
    counts = [int((packed == c).sum()) for c in palette.BAND_COLOURS_INT]
    assert counts == [116480, 22400, 67200, 112000, 450080, 113000, 113000, 112988, 112756, 220096]
    assert rgb[0, 13].tobytes().hex().upper() == "D9D6A3"
    assert rgb[13, 0].tobytes().hex().upper() == "08306B"
    assert rgb[0, 136].tobytes().hex().upper() == "FFF5EB"
    assert rgb[1199, 1199].tobytes().hex().upper() == "238B45"


def filtered_png(rgb, kinds):
    """A PNG whose row r is stored with filter ``kinds[r]``, worked out byte by byte."""
    height, width, _ = rgb.shape
    flat = np.pad(rgb.reshape(height, -1).astype(int), ((1, 0), (3, 0)))
    raw = bytearray()
    for r, kind in enumerate(kinds, 1):
        raw.append(kind)
        for i in range(3, flat.shape[1]):
            left, up, corner = flat[r, i - 3], flat[r - 1, i], flat[r - 1, i - 3]
            near = min((left, up, corner), key=lambda v: abs(left + up - corner - v))
            raw.append((flat[r, i] - [0, left, up, (left + up) // 2, near][kind]) % 256)
    chunk = lambda name, data: struct.pack(">I", len(data)) + name + data + struct.pack(">I", zlib.crc32(name + data))
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return png.SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b"")


def test_png_row_filters():
    rng = np.random.default_rng(8)
    for height, width in [(10, 7), (10, 1), (1, 9), (10, 23)]:
        rgb = rng.integers(0, 256, size=(height, width, 3), dtype=np.uint8)
        for kinds in ([0] * 10, [1] * 10, [2] * 10, [3] * 10, [4] * 10, [4, 0, 3, 1, 2, 4, 3, 2, 0, 1]):
            assert (png.decode_rgb(filtered_png(rgb, kinds[:height])) == rgb).all()


def test_png_round_trip():
    rng = np.random.default_rng(7)
    rgb = rng.integers(0, 256, size=(5, 4, 3), dtype=np.uint8)
    assert (png.decode_rgb(png.encode_rgb(rgb)) == rgb).all()
    assert png.decode_rgb(b"not a png") is None
    assert png.decode_rgb(png.SIGNATURE + b"\x00\x00") is None


def test_render_matches_numpy_band_colours():
    rng = np.random.default_rng(3)
    side = 7
    heights = rng.integers(-40, 300, size=side * side).astype(">i2")
    rgb = png.decode_rgb(render_np(heights.tobytes(), side))
    want = palette.rgb_np(heights.astype(np.int16).reshape(side, side)[:-1, :-1])
    assert rgb.shape == (6, 6, 3) and (rgb == want).all()


def test_scan_glob_is_case_sensitive(spark, tmp_dir):
    for name in ["N44W001.hgt", "N44W001.HGT", "N44W001.raw"]:
        with open(os.path.join(tmp_dir, name), "wb") as fh:
            fh.write(b"\x00\x01")
    files = scan_rasters(spark, tmp_dir, "*.hgt", layout="files")
    assert [r["name"] for r in files.collect()] == ["N44W001.hgt"]
    assert files.schema.names == ["path", "name", "modificationTime", "length", "content"]


def test_build_then_serve_the_ramp_tile(spark, tmp_dir):
    from reliefmap import schemas
    from reliefmap.plans import serving, tileset
    from reliefmap.sources.tiles import read_tiles

    ramp_file(tmp_dir)
    files = scan_rasters(spark, tmp_dir, "*.hgt", layout="files")
    tileset.build_tileset(spark, files, f"{tmp_dir}/tiles", side=1201)
    log = spark.createDataFrame([(1, None, None, None, "/api.tiles/7/179/46", None)], schemas.REQUESTS)
    row = serving.serve_tile_requests(log, read_tiles(spark, f"{tmp_dir}/tiles")).collect()[0]
    assert (row["status"], row["tile_key"]) == ("hit", "179,134,7")
    rgb = png.decode_rgb(bytes(row["image"]))
    assert hashlib.sha256(rgb.tobytes()).hexdigest() == "a4c847bf33fe5382d9e521009590b8cf7c5dba6db2f0f97d2394aaf01faefa27"


def test_heights_leave_a_large_batch_in_parts(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(F, "arrow_udf", lambda kind: lambda step: lambda *columns: steps.append(step))
    raster.decode_heights(F.col("content"), 301)
    batch = pa.array([struct.pack(">h", i) * 301 * 301 for i in range(40)])
    parts = list(steps[0](iter([batch, batch])))
    assert [heights[0].as_py() for part in parts for heights in part] == [*range(40), *range(40)]
    assert max(part.nbytes for part in parts) <= raster.PART_BYTES


def test_quantiles_decode_only_the_winner_of_each_cell(spark):
    files = [("a", "N01E001.hgt", "00010002"), ("b", "N01E001.hgt", "0003800000050004"), ("c", "N02E001.hgt", "8000800080008000")]
    files += [("d", "N03E001.hgt", None), ("d", "N03E001.hgt", None), ("e", None, "0001"), (None, "N04E001.hgt", "0001")]
    rows = [(path, name, None, len(h or "") // 2, h and bytearray.fromhex(h)) for path, name, h in files]
    found = terrain.elevation_quantiles_per_cell(spark.createDataFrame(rows, schemas.RASTER_FILES), 2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and plan.index("ArrowEvalPython") < plan.index("Join")
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 3, 4, 5), (3, 1, 4, 0, 0), (3, 1, 4, 0, 0)]
