"""Property tests: decoding any bytes, edge independence, partition independence."""

import datetime as dt
import struct

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reliefmap import schemas
from reliefmap.functions import palette, png
from reliefmap.functions.raster import decode_np, render_np
from reliefmap.plans import tileset


@given(st.binary(max_size=64), st.integers(min_value=1, max_value=5))
def test_any_bytes_decode_to_a_full_grid(blob, side):
    heights = decode_np(blob, side)
    assert heights.shape == (side * side,)
    k = min(len(blob) // 2, side * side)
    want = [struct.unpack(">h", blob[2 * i : 2 * i + 2])[0] for i in range(k)] + [0] * (side * side - k)
    assert heights.tolist() == want


@given(st.integers(min_value=2, max_value=6), st.data())
def test_last_row_and_column_never_change_pixels(side, data):
    values = data.draw(st.lists(st.integers(-32768, 32767), min_size=side * side, max_size=side * side))
    other = list(values)
    for i in range(side):
        other[i * side + side - 1] = data.draw(st.integers(-32768, 32767))
        other[(side - 1) * side + i] = data.draw(st.integers(-32768, 32767))
    a = png.decode_rgb(render_np(np.asarray(values, dtype=">i2").tobytes(), side))
    b = png.decode_rgb(render_np(np.asarray(other, dtype=">i2").tobytes(), side))
    assert (a == b).all()
    want = palette.rgb_np(np.asarray(values, dtype=np.int16).reshape(side, side)[:-1, :-1])
    assert (a == want).all()


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2), st.integers(0, 5)), min_size=1, max_size=25),
       st.integers(min_value=1, max_value=6))
def test_build_is_independent_of_partitioning(spark, rows, parts):
    t0 = dt.datetime(2026, 1, 1)
    files = [
        (f"/d/{i}/N{lat:02d}E{lng:03d}.hgt", f"N{lat:02d}E{lng:03d}.hgt", t0 + dt.timedelta(hours=h), 8,
         struct.pack(">4h", i * 37 % 300, 0, 0, 0))
        for i, (lat, lng, h) in enumerate(rows)
    ]
    df = spark.createDataFrame(files, schemas.RASTER_FILES)

    def built(d):
        return sorted((r["zoom"], r["x"], r["y"], r["path"], bytes(r["image"])) for r in tileset.built_tiles(d, side=2).collect())

    assert built(df.repartition(parts)) == built(df.coalesce(1))
