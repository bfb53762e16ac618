"""Remove repeated passages by relative Lempel-Ziv parsing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reliefmap.llm.pieces import WORDS, remove_repeats

WINDOW = WORDS.window


def factors(words: list[bytes], reference: dict, pieces: list[list[bytes]]) -> Iterator[tuple[int, int]]:
    """Greedy parse against the reference: ``offset, length`` of factors of a window or more.

    ``reference`` maps windows to their first place in ``pieces``. A factor runs as far as both
    sides agree. The parse goes on with the first window that the factor does not hold, so
    windows across a factor's boundary are looked up as well.
    """
    at = 0
    while at + WINDOW <= len(words):
        place = reference.get(tuple(words[at : at + WINDOW]))
        if place is None:
            at += 1
            continue
        other, offset = pieces[place[0]], place[1]
        length = WINDOW
        while at + length < len(words) and offset + length < len(other) and words[at + length] == other[offset + length]:
            length += 1
        yield at, length
        at += length - WINDOW + 1


def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse every piece against the block of earlier pieces with its anchor."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    block = pa.Table.from_batches(batches)
    anchor, content, doc, start = (block.column(i).to_numpy() for i in range(4))
    text = block.column("piece")
    rows = []
    order = np.lexsort((start, doc, anchor))
    for _, group in groupby(order.tolist(), key=anchor.__getitem__):
        reference, pieces, seen = {}, [], set()
        for i in group:
            if content[i] in seen:
                continue
            seen.add(content[i])
            words = text[i].as_py().split()
            rows += [(doc[i], content[i], *factor) for factor in factors(words, reference, pieces)]
            for at in range(len(words) - WINDOW + 1):
                reference.setdefault(tuple(words[at : at + WINDOW]), (len(pieces), at))
            pieces.append(words)
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
    columns = zip(*rows) if rows else [[]] * 4
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types)], names=["doc", "content", "offset", "length"]
    )


def _digest(text: bytes, gone: np.ndarray) -> tuple[int, int, str]:
    words = text.split()
    kept = [w for w, out in zip(words, gone.tolist()) if not out] if gone.any() else words
    return len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove words inside 20-word passages that already stand earlier in the corpus.

    Earlier means a smaller ``doc_id``, or the same document and an earlier word. Every passage
    is judged on the input. Words are runs without ASCII white space, compared as they are.

    Returns ``doc_id, n_words, n_removed, kept_sha256`` per row; the digest is of the words that
    stay, joined by one space. Null and short texts lose nothing. Null ids come before all
    others and are told apart from each other as little as other rows that share an id: what
    only such rows have in common stays.
    """
    return remove_repeats(docs, WORDS, parse_blocks, _digest, "n_words long, n_removed long, kept_sha256 string")
