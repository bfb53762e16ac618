"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

import pytest

from reliefmap.llm.spelling import spelling_variants


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def all_pairs(counts, ratio):
    rows = []
    form = {}
    near = {w: [v for v in counts if v != w and is_near(v, w)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[word]:
            form[word] = best
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(rows)


def occurrences(spark, words):
    return spark.createDataFrame([(w, "x") for w in words], "word string, n string")


@pytest.mark.parametrize("seed", range(4))
def test_every_near_word_is_found(spark, seed):
    # Made-up words of few letters, so that many are near and share long beginnings and ends.
    rng = random.Random(seed)
    letters = ["ab", "aé", "abß", "az\U0001f600"][seed]
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(3, 7))) for _ in range(130)]
    said = [w for w in words for _ in range(rng.choice([1, 2, 4, 20, 50]))] + [None, "", "aaaa", "aaaaa", "aaaa"]
    rng.shuffle(said)
    counts = {w: n for w, n in Counter(said).items() if w and len(w) >= 4 and n >= 2}
    got = spelling_variants(occurrences(spark, said), min_length=4, ratio=3).collect()
    assert sorted(map(tuple, got)) == all_pairs(counts, 3)


def test_forms_are_followed_to_the_root(spark):
    said = ["receive"] * 200 + ["recieve"] * 3 + ["receve"] * 2 + ["receeve"] * 20 + ["recceeve"] * 2
    got = {r.word: (r.form, r.root) for r in spelling_variants(occurrences(spark, said), min_length=6).collect()}
    assert got["recceeve"] == ("receeve", "receive") and got["receive"] == (None, "receive")
    assert got["receve"] == ("receive", "receive") and got["recieve"] == (None, "recieve")


def test_long_words_and_no_words(spark):
    long = "ab" * 20_000
    said = [long] * 20 + [long[:7777] + long[7778:]] * 2 + [long + "x" * 9] * 2
    got = {len(r.word): r for r in spelling_variants(occurrences(spark, said)).collect()}
    assert got[39_999].form == long and got[40_000].n_near == 1 and got[40_009].n_near == 0
    assert spelling_variants(occurrences(spark, [])).count() == 0
