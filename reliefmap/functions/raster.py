"""Raster bytes: decoding, rendering and PNG reading as vectorised Arrow UDFs.

A raster file is a headerless grid of ``side x side`` big-endian signed 16-bit
heights, row 0 at the north edge. Decoding keeps the first ``side**2`` values,
ignores an odd last byte and pads a short file with zeros, so any byte string
becomes a full grid. The no-data value -32768 is kept as it is.

These are the only Python steps of the raster jobs: each works on one raster row
at a time, inside an Arrow batch, and every step across rows is left to Spark.
Batches are bounded by ``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MB by
default, about 22 full-size rasters), and a decoded grid is the size of its
file, so worker memory stays bounded whatever the raster side. Steps that return
more than a few figures per raster give their results back a few rows at a time
(``in_parts``), so that a worker never holds those of a whole batch.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reliefmap.functions import palette, png

DEFAULT_SIDE = 1201
# Side of the rasters in the tile service's dem_files table (301 samples, 300-pixel tiles).
SERVICE_TABLE_SIDE = 301
# What a worker takes up at a time from a batch of rows; one row may be larger.
PART_BYTES = 1 << 20


def expected_length(side: int) -> int:
    """Byte length of a complete raster of the given side."""
    return 2 * side * side


def decode_np(content, side: int) -> np.ndarray:
    """Flat int16 grid of exactly ``side**2`` heights from raster bytes."""
    n = side * side
    out = np.zeros(n, dtype=np.int16)
    if content:
        k = min(len(content) // 2, n)
        out[:k] = np.frombuffer(content, dtype=">i2", count=k)
    return out


def trimmed_np(heights: np.ndarray, side: int) -> np.ndarray:
    """The grid without its last row and column, shape (side-1, side-1)."""
    return heights.reshape(side, side)[: side - 1, : side - 1]


def in_parts(batches: Iterator[pa.Array | tuple[pa.Array, ...]], work: Callable[..., pa.Array]) -> Iterator[pa.Array]:
    """``work`` on a few rows of each batch at a time, as many as take about ``PART_BYTES``."""
    for batch in batches:
        columns = batch if isinstance(batch, tuple) else (batch,)
        n = len(columns[0])
        rows = max(1, n * PART_BYTES // max(1, sum(c.nbytes for c in columns)))
        for start in range(0, n, rows):
            yield work(*[c.slice(start, rows) for c in columns])


def render_np(content, side: int, level: int = 6) -> bytes:
    """PNG tile of ``side-1`` pixels square, coloured by relief band."""
    grid = trimmed_np(decode_np(content, side), side)
    return png.encode_rgb(palette.rgb_np(grid), level)


def _list_array(values: np.ndarray, rows: int, width: int, arrow_type) -> pa.Array:
    offsets = pa.array(np.arange(0, (rows + 1) * width, width, dtype=np.int64), pa.int64())
    return pa.LargeListArray.from_arrays(offsets, pa.array(values.reshape(-1), arrow_type)).cast(
        pa.list_(arrow_type)
    )


def decode_heights(content: Column, side: int = DEFAULT_SIDE) -> Column:
    """``array<smallint>`` of exactly ``side**2`` heights, row-major, from ``content``.

    Content is cut and padded before it goes to Python, so that the byte limit of Arrow
    batches also bounds what they decode to.
    """
    size = expected_length(side)
    whole = F.least(F.length(content) - F.length(content) % 2, F.lit(size))
    padded = F.rpad(F.coalesce(F.substring(content, F.lit(1), whole), F.lit(b"")), size, F.lit(b"\x00"))

    def decode(blobs: pa.Array) -> pa.Array:
        heights = np.frombuffer(b"".join(blobs.to_pylist()), ">i2").astype(np.int16)
        return _list_array(heights, len(blobs), side * side, pa.int16())

    @F.arrow_udf("array<smallint>")
    def _decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_parts(batches, decode)

    return _decode(padded)


def render_png(content: Column, side: int = DEFAULT_SIDE, level: int = 6) -> Column:
    """Opaque RGB PNG of ``side-1`` pixels square rendered from ``content``."""

    @F.arrow_udf("binary")
    def _render(blobs: pa.Array) -> pa.Array:
        return pa.array([render_np(b, side, level) for b in blobs.to_pylist()], pa.binary())

    return _render(content)


def height_counts(content: Column, side: int = DEFAULT_SIDE) -> Column:
    """``array<struct<height:smallint,samples:bigint>>``: how often each height occurs, lowest first."""

    @F.arrow_udf("array<struct<height:smallint,samples:bigint>>")
    def _count(blobs: pa.Array) -> pa.Array:
        counted = [np.unique(decode_np(b.as_py(), side), return_counts=True) for b in blobs]
        starts = pa.array(np.cumsum([0] + [len(heights) for heights, _ in counted]), pa.int32())
        heights, samples = ([np.concatenate(part) for part in zip(*counted)] if counted else ([], []))
        rows = pa.StructArray.from_arrays([pa.array(heights, pa.int16()), pa.array(samples, pa.int64())], ["height", "samples"])
        return pa.ListArray.from_arrays(starts, rows)

    return _count(content)


def band_counts(content: Column, side: int = DEFAULT_SIDE) -> Column:
    """``array<bigint>``: pixels of each relief band in the raster's tile."""

    @F.arrow_udf("array<bigint>")
    def _count(blobs: pa.Array) -> pa.Array:
        bands = (palette.bands_np(trimmed_np(decode_np(b.as_py(), side), side)) for b in blobs)
        return pa.array([np.bincount(b.reshape(-1), minlength=palette.N_BANDS) for b in bands], pa.list_(pa.int64()))

    return _count(content)


def png_band_counts(image: Column) -> Column:
    """``array<struct<band:int,pixels:bigint>>``: pixels of each relief colour present in a PNG.

    Other colours are band -1. An image that is null or does not decode has a null band with 0.
    """
    colours = np.array(palette.BAND_COLOURS_INT)
    order = np.argsort(colours)

    def count(blob: bytes | None) -> list[dict]:
        rgb = png.decode_rgb(blob) if blob is not None else None
        if rgb is None:
            return [{"band": None, "pixels": 0}]
        packed = rgb.astype(np.int64) @ np.array([1 << 16, 1 << 8, 1])
        found, pixels = np.unique(packed, return_counts=True)
        at = order[np.minimum(np.searchsorted(colours[order], found), len(order) - 1)]
        band = np.where(colours[at] == found, at, -1)
        return [{"band": int(b), "pixels": int(pixels[band == b].sum())} for b in np.unique(band)]

    @F.arrow_udf("array<struct<band:int,pixels:bigint>>")
    def _count(images: pa.Array) -> pa.Array:
        return pa.array([count(i.as_py()) for i in images], pa.list_(pa.struct({"band": pa.int32(), "pixels": pa.int64()})))

    return _count(image)


def decoded_samples_sql(side: int, source: str) -> str:
    """DuckDB reference SQL CTEs over ``source`` (rows with path and content).

    ``grid_lists`` holds each file's ``side**2`` samples as 4-hex-digit texts
    (complete byte pairs only, cut or padded with zeros); ``height_lists`` the
    signed heights as a list; ``height_rows`` one row per sample with its
    zero-based index ``i``.
    """
    n = side * side
    return f"""
grid_lists AS (
  SELECT *, list_resize(regexp_extract_all(hex(content), '[0-9A-F]{{4}}'), {n}, '0000') AS hx
  FROM {source}),
height_lists AS (
  SELECT * EXCLUDE (hx),
         list_transform(hx, lambda v: CAST(CASE WHEN ('0x' || v)::INTEGER >= 32768
                                           THEN ('0x' || v)::INTEGER - 65536
                                           ELSE ('0x' || v)::INTEGER END AS SMALLINT)) AS heights
  FROM grid_lists),
height_rows AS (
  SELECT * EXCLUDE (heights, content), generate_subscripts(heights, 1) - 1 AS i, unnest(heights) AS h
  FROM height_lists)
"""


def png_differences(old: Column, new: Column) -> Column:
    """Pixels whose RGB differ between two PNGs; null if either does not decode or sizes differ."""

    @F.arrow_udf("bigint")
    def _diff(olds: pa.Array, news: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(olds.to_pylist(), news.to_pylist()):
            ra = png.decode_rgb(a) if a is not None else None
            rb = png.decode_rgb(b) if b is not None else None
            if ra is None or rb is None or ra.shape != rb.shape:
                out.append(None)
            else:
                out.append(int((ra != rb).any(axis=2).sum()))
        return pa.array(out, pa.int64())

    return _diff(old, new)
