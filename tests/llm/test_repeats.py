"""Repeated passages and text against brute force on small documents."""

import hashlib
import random
import re

import pytest

from reliefmap.llm.passage_dedup import factors, remove_repeated_passages
from reliefmap.llm.text_dedup import remove_repeated_text, repeat_groups, suffix_array

SCHEMA = "doc_id long, text string, doc string, content string"  # names that the operators use inside


def documents():
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "Übung", "z"]) for _ in range(n))
    shared, other = say(30), say(25)
    texts = [
        say(80), f"{say(9)} {shared} {say(5)}", f"{shared}\n{other}", None, "", "  \t\n", "one", shared,
        f"{other}\x0b{say(30)} {other}", "x " * 300, "x " * 41, f"{shared} {shared}", shared[3:], f"\x00{shared}\x00",
        say(20_000) + shared,
    ]
    rows = [(i, t, "d", "c") for i, t in enumerate(texts)]
    return rows + [rows[2], (None, shared, None, None), (None, None, None, None)]


def covered(items, size, is_repeat):
    gone = [False] * len(items)
    for at in range(len(items) - size + 1):
        if is_repeat(items[at : at + size], at):
            gone[at : at + size] = [True] * size
    return gone


def brute_passages(rows):
    split = [((-1 if i is None else i), re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t, *_ in rows]
    first = {}
    for i, words in split:
        for at in range(len(words) - 19):
            key = tuple(words[at : at + 20])
            first[key] = min(first.get(key, (i, at)), (i, at))
    for i, words in split:
        gone = covered(words, 20, lambda w, at, i=i: first[tuple(w)] < (i, at))
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        yield (None if i < 0 else i), len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()


def brute_text(rows):
    raw = [((-1 if i is None else i), (t or "").encode()) for i, t, *_ in rows]
    first = {}
    for i, text in raw:
        for at in range(len(text) - 49):
            first[text[at : at + 50]] = min(first.get(text[at : at + 50], i), i)
    for i, text in raw:
        gone = covered(text, 50, lambda b, at, i=i: first[b] < i)
        runs = sum(g and not before for before, g in zip([False, *gone], gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        yield (None if i < 0 else i), len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize(
    "operator, brute", [(remove_repeated_passages, brute_passages), (remove_repeated_text, brute_text)]
)
def test_matches_brute_force(spark, operator, brute):
    rows = documents()
    got = operator(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(brute(rows), key=str)
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []


def test_factors_look_across_their_boundary():
    left, right = [b"a%d" % i for i in range(25)], [b"b%d" % i for i in range(25)]
    pieces = [left, right, left[-10:] + right[:10]]
    reference = {}
    for n, piece in enumerate(pieces):
        for at in range(len(piece) - 19):
            reference.setdefault(tuple(piece[at : at + 20]), (n, at))
    assert list(factors(left + right, reference, pieces)) == [(0, 25), (15, 20), (25, 25)]


def test_maximal_repeats_name_all_occurrences():
    core = bytes(range(65, 65 + 52))
    pieces = [b"1" + core + b"x", b"2" + core + b"x", b"3" + core + b"y"]
    piece, offset, common, left = suffix_array(pieces)
    groups = {(length, tuple(sorted(piece[a:b].tolist()))) for a, b, length in repeat_groups(common, left)}
    assert groups == {(52, (0, 1, 2)), (53, (0, 1))}
