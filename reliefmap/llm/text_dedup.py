"""Remove repeated text by the maximal repeats of an enhanced suffix array."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reliefmap.llm.pieces import BYTES, remove_repeats

WINDOW = BYTES.window
_WIDTH = 128  # bytes compared; no piece is longer
_SUFFIXES = 200_000  # sorted at a time; the suffixes of one anchor always stay together


def suffix_array(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted suffixes of at least a window: ``piece, offset``, common prefix with the one before, left byte.

    The left byte is -1 at the start of a piece, where what stands before is unknown.
    """
    length = np.array([len(p) for p in pieces])
    flat = np.frombuffer(b"".join(pieces) + bytes(_WIDTH), np.uint8)
    begin = np.r_[0, np.cumsum(length)[:-1]]
    count = length - WINDOW + 1
    piece = np.repeat(np.arange(len(pieces)), count)
    offset = np.arange(count.sum()) - np.repeat(np.r_[0, np.cumsum(count)[:-1]], count)
    at = begin[piece] + offset
    rest = length[piece] - offset
    table = np.lib.stride_tricks.sliding_window_view(flat, _WIDTH)[at]
    table[np.arange(_WIDTH) >= rest[:, None]] = 0
    order = np.argsort(table.view(f"S{_WIDTH}").ravel(), kind="stable")
    table, rest = table[order], rest[order]
    differs = np.c_[table[1:] != table[:-1], np.ones(max(0, len(table) - 1), bool)]
    common = np.r_[0, np.minimum(differs.argmax(axis=1), np.minimum(rest[1:], rest[:-1]))]
    left = np.where(offset > 0, flat[at - 1].astype(np.int16), -1)[order]
    return piece[order], offset[order], common, left


def repeat_groups(common: np.ndarray, left: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Maximal repeats as intervals ``first, end, length`` of the suffix array.

    A stack holds the open intervals of the common-prefix tree while the array is scanned.
    An interval closes where the common prefix gets shorter. It is a maximal repeat if its
    suffixes don't all continue the same byte to the left; else a longer repeat holds it.
    """
    # Blocks of suffixes that share a window; those with one left byte hold no maximal repeat.
    edges = np.flatnonzero(np.r_[common < WINDOW, True])
    change = np.cumsum(np.r_[0, (left[1:] != left[:-1]) | (left[1:] < 0)])
    diverse = lambda a, b: change[b - 1] > change[a]
    wide = (np.diff(edges) > 1) & diverse(edges[:-1], edges[1:])
    for first, end in zip(edges[:-1][wide].tolist(), edges[1:][wide].tolist()):
        stack = []
        for i in range(first + 1, end + 1):
            length, begin = int(common[i]) if i < end else 0, i - 1
            while stack and stack[-1][1] > length:
                begin, depth = stack.pop()
                if diverse(begin, i):
                    yield begin, i, depth
            if length >= WINDOW and (not stack or stack[-1][1] < length):
                stack.append((begin, length))


def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Maximal repeats among the pieces of each anchor; all occurrences after the smallest document's."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).sort_by("anchor")
    anchor, content, doc = (table.column(i).to_numpy() for i in range(3))
    text = table.column("piece")
    size = np.cumsum(pc.binary_length(text).to_numpy() - WINDOW + 1)
    last = np.flatnonzero(np.r_[anchor[1:] != anchor[:-1], True])
    ends = last[np.r_[np.diff(size[last] // _SUFFIXES) > 0, True]] + 1
    for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
        piece, offset, common, left = suffix_array(text[a:b].to_pylist())
        owner = doc[a:b][piece]
        longest = np.zeros(len(piece), np.int32)
        for first, end, length in repeat_groups(common, left):
            owners = owner[first:end]
            later = first + np.flatnonzero(owners > owners.min())
            longest[later] = np.maximum(longest[later], length)
        found = np.flatnonzero(longest)
        if len(found):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(owner[found]),
                    pa.array(content[a:b][piece[found]]),
                    pa.array(offset[found].astype(np.int32)),
                    pa.array(longest[found]),
                ],
                names=["doc", "content", "offset", "length"],
            )


def _digest(text: bytes, gone: np.ndarray) -> tuple[int, int, int, str]:
    runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if runs else text
    return len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest()


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Remove bytes inside 50-byte strings that also stand in a document with a smaller id.

    Every string is judged on the input; overlaps count, and matches stay inside documents.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` per row; the digest is of the
    bytes that stay. Null and short texts lose nothing. Null ids come before all others, and
    rows that share an id never remove text from each other.
    """
    return remove_repeats(
        docs, BYTES, scan_blocks, _digest, "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
