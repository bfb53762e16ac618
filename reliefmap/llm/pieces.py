"""Cut texts into pieces that equal passages cut alike, and match the pieces corpus-wide.

Two passages of ``window`` equal symbols (words or bytes) share the smallest hash among
their ``anchor``-symbol strings. A piece is a run of windows with the same smallest hash, so
windows that occur twice meet under one anchor wherever they stand. Only the hashes travel:
about one piece for every eight words or sixteen bytes.

Corpora are matched in two steps. Pieces that a smaller document repeats whole are settled
by their hashes. Anchors under which different pieces stand need the texts of one copy of
each; an operator compares these by its own method and returns the repeated parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reliefmap.jobs import ensure_checkpoint_dir

NO_ID = -(1 << 63)  # stands for a null doc_id, before all others
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20  # symbols hashed at a time, so that long texts need bounded memory
_LONGEST = 64  # windows in a piece
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@dataclass(frozen=True)
class Unit:
    """What a text is a sequence of, and how long a repeated window is."""

    words: bool
    window: int
    anchor: int


WORDS = Unit(words=True, window=20, anchor=8)
BYTES = Unit(words=False, window=50, anchor=20)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that their order and low bits look random."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


_known_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # filled by each task for itself


def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if bits not in _known_powers:
        up, down = (np.full(1 << bits, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        up[0] = down[0] = 1
        _known_powers.clear()
        _known_powers[bits] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _known_powers[bits]


def _sums(values: np.ndarray) -> np.ndarray:
    """Running sums that give the hash of any run of the values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(max(21, len(values).bit_length()))[0][: len(values)], out=sums[1:])
    return sums


def _run_hashes(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of each run ``start .. stop``, the same wherever the run stands."""
    down = _powers(max(21, (len(sums) - 1).bit_length()))[1]
    return mix((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64))


def _window_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    down = _powers(max(21, (len(sums) - 1).bit_length()))[1]
    return (sums[size:] - sums[:-size]) * down[: len(sums) - size]


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` values."""
    return _window_hashes(_sums(values), size)


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of every word."""
    gap = np.ones(len(text) + 2, np.int8)
    gap[1:-1] = _SPACE[np.frombuffer(text, np.uint8)]
    step = np.diff(gap)
    return np.flatnonzero(step == -1), np.flatnonzero(step == 1)


def symbols(text: bytes, unit: Unit) -> np.ndarray:
    """A 64-bit value for each word or byte of the text."""
    values = _BYTE_VALUES[np.frombuffer(text, np.uint8)]
    return _run_hashes(_sums(values), *word_bounds(text)) if unit.words else values


def cut(text: bytes, unit: Unit) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``anchor, content, start, stop`` of the pieces; windows start in ``start .. stop - window``."""
    values, size = symbols(text, unit), unit.window
    parts = []
    for begin in range(0, len(values) - size + 1, _BLOCK):
        block = values[begin : begin + _BLOCK + size - 1]
        sums = _sums(block)
        low = _window_hashes(sums, unit.anchor)
        width, span = 1, size - unit.anchor + 1
        while width < span:  # smallest hash of ever longer runs of anchors
            step = min(width, span - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        first = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
        last = np.r_[first[1:], len(low)]
        if (last - first).max() > _LONGEST:
            first = np.concatenate([np.arange(a, b, _LONGEST) for a, b in zip(first, last)])
            last = np.r_[first[1:], len(low)]
        stop = last + size - 1
        parts.append((low[first], _run_hashes(sums, first, stop), first + begin, stop + begin))
    if not parts:
        return (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
    anchor, content, start, stop = (np.concatenate(x) for x in zip(*parts))
    return anchor, content.view(np.int64), start, stop


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The text of each row as bytes, then its other columns as Arrow scalars."""
    names = batch.schema.names
    text = batch.column(names.index("text")).cast(pa.large_binary())
    rest = [batch.column(i) for i, n in enumerate(names) if n != "text"]
    for i in range(batch.num_rows):
        yield (text[i].as_py() or b"", *[c[i] for c in rest])


def _lists(key: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Group columns by key: the distinct keys, and one list per key and column."""
    order = np.argsort(key, kind="stable")
    keys, first = np.unique(key[order], return_index=True)
    offsets = pa.array(np.r_[first, len(key)].astype(np.int32))
    return keys, [pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in columns]


def _settled(content: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by content and document, which rows of it have a smaller document, which come first."""
    order = np.lexsort((doc, content))
    new = np.r_[True, content[order][1:] != content[order][:-1]]
    smallest = doc[order][np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    return order, doc[order] > smallest, new


def _index(unit: Unit, buckets: int) -> Callable:
    schema = pa.schema(
        [("bucket", pa.int32()), ("known", pa.bool_())]
        + [("anchor", pa.list_(pa.int32())), ("content", pa.list_(pa.int64())), ("doc", pa.list_(pa.int64()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, contents, docs = [], [], []
            for text, doc in rows_of(batch):
                anchor, content, _, _ = cut(text, unit)
                anchors.append(anchor)
                contents.append(content)
                docs.append(np.full(len(anchor), doc.as_py(), np.int64))
            if not sum(map(len, docs)):
                continue
            anchor, content, doc = map(np.concatenate, (anchors, contents, docs))
            # Copies inside the batch are settled here: each batch sends a common piece once.
            order, known, new = _settled(content, doc)
            for settled, chosen in ((True, order[known]), (False, order[new])):
                chosen = np.sort(chosen)
                key = (doc if settled else anchor.view(np.int64))[chosen] % buckets
                short = (anchor[chosen] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                if settled:
                    short = np.zeros(0, np.int32)
                    keys, (c, d) = _lists(key, content[chosen], doc[chosen])
                    a = pa.array([[]] * len(keys), pa.list_(pa.int32()))
                else:
                    keys, (a, c, d) = _lists(key, short, content[chosen], doc[chosen])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.astype(np.int32)), pa.array(np.full(len(keys), settled)), a, c, d], schema=schema
                )

    return run


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: pieces that a smaller one repeats whole, and pieces whose texts are needed."""
    flat = lambda batch, name: batch.column(name).flatten().to_numpy(zero_copy_only=False)
    whole, anchors, contents, docs = [], [], [], []
    for batch in batches:
        known = batch.filter(batch.column("known"))
        whole.append((flat(known, "doc"), flat(known, "content")))
        rest = batch.filter(pc.invert(batch.column("known")))
        for out, name in ((anchors, "anchor"), (contents, "content"), (docs, "doc")):
            out.append(flat(rest, name))
    if not whole:
        return
    anchor, content, doc = map(np.concatenate, (anchors, contents, docs))
    send = np.empty(0, np.int64)
    if len(doc):
        order, known, new = _settled(content, doc)
        whole.append((doc[order[known]], content[order[known]]))
        one = order[new]
        one = one[np.argsort(anchor[one], kind="stable")]
        edge = np.r_[True, anchor[one][1:] != anchor[one][:-1], True]
        send = one[~(edge[:-1] & edge[1:])]  # anchors with several pieces
    repeated, settled = map(np.concatenate, zip(*whole))
    for ids, pieces, is_open in ((repeated, settled, False), (doc[send], content[send], True)):
        keys, (lists,) = _lists(ids, pieces)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys), lists, pa.array(np.full(len(keys), is_open))], names=["doc", "pieces", "open"]
        )


def _texts(unit: Unit) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], [], [], []]
            for text, doc, wanted in rows_of(batch):
                anchor, content, start, stop = cut(text, unit)
                found = np.flatnonzero(np.isin(content, wanted.values.to_numpy()))
                found = found[np.unique(content[found], return_index=True)[1]]
                first, last = start[found], stop[found]
                if unit.words and len(found):
                    begin, end = word_bounds(text)
                    first, last = begin[first], end[last - 1]
                out[0].append(anchor[found].view(np.int64))
                out[1].append(content[found])
                out[2].append(np.full(len(found), doc.as_py(), np.int64))
                out[3].append(start[found])
                out[4] += [text[a:b] for a, b in zip(first.tolist(), last.tolist())]
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(np.concatenate(x)) for x in out[:4]], pa.array(out[4], pa.binary())],
                names=["anchor", "content", "doc", "start", "piece"],
            )

    return run


def _apply(unit: Unit, digest: Callable, schema: pa.Schema) -> Callable:
    def repeated(text: bytes, size: int, settled: pa.Scalar, parts: pa.Scalar) -> np.ndarray:
        """Which of the text's symbols lie in a repeated window."""
        _, content, start, stop = cut(text, unit)
        gone = np.isin(content, settled.values.to_numpy()) if settled.is_valid else np.zeros(len(content), bool)
        begins, ends = [start[gone]], [stop[gone]]
        if unit.words:  # a later copy in the same document is a repeat, too
            hashed = window_hashes(symbols(text, unit), unit.window)
            later = np.ones(len(hashed), bool)
            later[np.unique(hashed, return_index=True)[1]] = False
            begins.append(np.flatnonzero(later))
            ends.append(begins[-1] + unit.window)
        if parts.is_valid:
            piece, offset, length = (parts.values.field(i).to_numpy() for i in range(3))
            order = np.argsort(content)
            low, high = (np.searchsorted(content[order], piece, side) for side in ("left", "right"))
            for k in range(int((high - low).max())):  # once, but for pieces that the text repeats
                has = low + k < high
                begins.append(start[order[low[has] + k]] + offset[has])
                ends.append(begins[-1] + length[has])
        count = lambda at: np.bincount(np.concatenate(at), minlength=size + 1)
        return np.cumsum(count(begins) - count(ends))[:-1] > 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, doc, settled, parts in rows_of(batch):
                size = len(word_bounds(text)[0]) if unit.words else len(text)
                if size >= unit.window and (unit.words or settled.is_valid or parts.is_valid):
                    gone = repeated(text, size, settled, parts)
                else:
                    gone = np.zeros(size, bool)
                rows.append((doc.as_py(), *digest(text, gone)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema
                )

    return run


def remove_repeats(docs: DataFrame, unit: Unit, compare: Callable, digest: Callable, result: str) -> DataFrame:
    """Run ``digest(text, repeated)`` on every row of ``docs``, with a flag for each symbol.

    ``compare`` gets Arrow batches ``anchor, content, doc, start, piece`` that hold all pieces of
    their anchors, and yields ``doc, content, offset, length`` for the parts that repeat.
    ``result`` is the schema of what ``digest`` returns, after ``doc_id``.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("text", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"))
    entries = texts.mapInArrow(
        _index(unit, buckets),
        "bucket int, known boolean, anchor array<int>, content array<long>, doc array<long>",
    )
    of = lambda is_open: F.flatten(F.collect_list(F.when(F.col("open") == is_open, F.col("pieces"))))
    marks = (
        entries.repartitionById(buckets, "bucket")
        .mapInArrow(_match, "doc long, pieces array<long>, open boolean")
        .groupBy("doc")
        .agg(of(False).alias("settled"), of(True).alias("open"))
        .checkpoint()
    )
    pieces = texts.join(marks.where(F.size("open") > 0).select("doc", "open"), "doc").select("text", "doc", "open")
    parts = (
        pieces.mapInArrow(_texts(unit), "anchor long, content long, doc long, start long, piece binary")
        .repartition("anchor")
        .mapInArrow(compare, "doc long, content long, offset int, length int")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("content", "offset", "length")).alias("parts"))
    )
    schema = f"doc_id long, {result}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return (
        texts.join(marks.select("doc", "settled"), "doc", "left")
        .join(parts, "doc", "left")
        .select("text", "doc", "settled", "parts")
        .mapInArrow(_apply(unit, digest, arrow), schema)
        .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
    )
