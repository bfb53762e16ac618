"""Shared lines against a version that remembers every document of every line."""

import random
from collections import defaultdict

import pytest

from reliefmap.llm.line_dedup import drop_shared_lines

DOCS = "doc_id long, text string, n_lines string, gone string"
ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)


def remembering(rows, min_docs, min_chars):
    holders = defaultdict(list)
    for row, (doc_id, text) in enumerate(rows):
        for line in {key(line) for line in (text or "").split("\n")}:
            holders[line].append((doc_id if doc_id is not None else -(2**63), row))
    out = []
    for doc_id, text in rows:
        me, lines = doc_id if doc_id is not None else -(2**63), (text or "").split("\n")
        shared = lambda line: len(line) >= min_chars and len(holders[line]) >= min_docs
        kept = [line for line in lines if not (shared(key(line)) and max(holders[key(line)])[0] != me)]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("batches, min_docs", [(1, 3), (6, 3), (9, 2)])
def test_lines_stay_in_the_newest_document(spark, batches, min_docs):
    rng = random.Random(batches)
    pool = [f"Line {i} of some text" for i in range(30)] + ["ÉÉÉÉÉÉÉÉÉÉ", "short", "", "  \t", "LINE 1 of some text \r", "\x0bline 2 of some text"]
    rows = []
    for _ in range(200):
        lines = [rng.choice(pool) for _ in range(rng.randint(0, 5))] + ["one very common line"] * rng.randint(0, 2)
        rows.append((rng.randint(-5, 400), "\n".join(lines)))
    rows += [(7, None), (None, "one very common line\nmine"), (None, None), (9, ""), (9, "Line 3 of some text\n")] + rows[:3]
    got = drop_shared_lines(spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS), min_docs, 10, batches)
    assert got.columns == ["doc_id", "text", "gone", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.drop("gone").collect()), key=str) == remembering(rows, min_docs, 10)


def test_no_documents_and_long_ones(spark):
    assert drop_shared_lines(spark.createDataFrame([], DOCS)).count() == 0
    text = "\n".join(f"line number {i} of a long text" for i in range(50_000))
    rows = [(i, text, "", "") for i in range(3)]
    got = {r.doc_id: r.n_dropped for r in drop_shared_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {0: 50_000, 1: 50_000, 2: 0}
