"""Groups spelling variants: words that differ by one letter from a much more frequent one."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 7
MIN_COUNT = 2
RATIO = 10

_ID_BITS = 33  # of the row number in an id made by monotonically_increasing_id
_PAIRS = "prefix long, suffix long, id long, n long, gap boolean, first boolean"


def _common(a: str, b: str) -> int:
    """Length of the common beginning."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def _number_nodes(edges: dict[int, tuple[str, str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Numbers of the trie nodes on each word's path, for words sorted over partitions.

    ``edges`` holds the first and last word of each partition. A word shares its beginnings with
    its neighbours in the order, so a scan that remembers one word numbers all nodes. Only nodes
    that two words share are numbered, since others can't lead to a near word. Nodes that go on
    in the next partition are named by the partition where they start and their depth, which
    all partitions can tell.
    """
    order = sorted(edges)
    starts: dict[int, list[int]] = {}  # partition where each beginning of its first word starts
    for before, part in zip([None, *order], order):
        if before is None:
            starts[part] = []
            continue
        (first, last), older = edges[before], starts[before]
        through = _common(first, last)  # these run through the whole partition before
        reach = _common(last, edges[part][0])
        starts[part] = [older[d] if d < min(through, len(older)) else before for d in range(reach)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, nodes, made, part, last = None, [0], 0, 0, ""
        before = after = ""

        def emit(following: str) -> tuple[int, list[int]]:
            """Number the held word's nodes, now that both neighbours are known."""
            nonlocal nodes, made
            word = held[1]
            del nodes[_common(word, last) + 1 :]
            begun = min(_common(word, edges[part][0]), len(starts[part]))
            ending = _common(word, after)
            for depth in range(len(nodes), max(_common(word, last), _common(word, following)) + 1):
                if depth <= begun:
                    nodes.append(-(starts[part][depth - 1] << _ID_BITS | depth))
                elif depth <= ending:
                    nodes.append(-(part << _ID_BITS | depth))
                else:
                    made += 1
                    nodes.append(part << _ID_BITS | made)
            return held[0], list(nodes)

        for batch in batches:
            rows = []
            for number, word, here in zip(*(column.to_pylist() for column in batch.columns)):
                if held is None:
                    part, place = here, order.index(here)
                    before = edges[order[place - 1]][1] if place else ""
                    after = edges[order[place + 1]][0] if place + 1 < len(order) else ""
                    last = before
                else:
                    rows.append(emit(word))
                    last = held[1]
                held = (number, word)
            yield _nodes_batch(rows)
        if held is not None:
            yield _nodes_batch([emit(after)])

    return scan


def _nodes_batch(rows: list[tuple[int, list[int]]]) -> pa.RecordBatch:
    ids, nodes = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(nodes, pa.list_(pa.int64()))], ["id", "nodes"])


def _trie_nodes(words: DataFrame) -> DataFrame:
    """``id, nodes`` for ``id, word, part``, sorted by word over the partitions ``part``."""
    # Two words for each partition.
    edges = {r.part: (r.a, r.z) for r in words.groupBy("part").agg(F.min("word").alias("a"), F.max("word").alias("z")).collect()}
    return words.select("id", "word", "part").mapInArrow(_number_nodes(edges), "id long, nodes array<long>")


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a prefix and a suffix node that make up a word, whole or without one letter.

    ``first`` marks a left-out letter that differs from the one before it. Leaving out any
    letter of a run gives the same word, so only the first one counts.
    """
    names = [field.split()[0] for field in _PAIRS.split(", ")]
    types = [pa.int64()] * 4 + [pa.bool_()] * 2
    for batch in batches:
        rows = []
        for number, word, n, prefixes, suffixes in zip(*(column.to_pylist() for column in batch.columns)):
            length = len(word)
            for at in range(max(0, length - len(suffixes)), min(length, len(prefixes) - 1) + 1):
                if at < length and length - at - 1 < len(suffixes):
                    first = at == 0 or word[at] != word[at - 1]
                    rows.append((prefixes[at], suffixes[length - at - 1], number, n, True, first))
                if length - at < len(suffixes):
                    rows.append((prefixes[at], suffixes[length - at], number, n, False, False))
        columns = zip(*rows) if rows else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _near_words(pairs: DataFrame) -> DataFrame:
    """``id, n_near, best`` of every word with near words; ``best`` orders them by count, then word.

    Words with one pair of nodes and a letter left out between them differ in that letter. There
    are at most as many as the alphabet has letters. A whole word with the pair lacks the letter.
    Every two near words meet in exactly one pair.
    """
    rank = F.struct("n", (-F.col("id")).alias("minus_id"), "first")
    groups = (
        pairs.groupBy("prefix", "suffix")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("gap"), rank)), asc=False).alias("gapped"),
            F.max(F.when(~F.col("gap"), rank)).alias("whole"),
        )
        .where(F.size("gapped") + F.col("whole").isNotNull().cast("int") > 1)
        .withColumn("longer", F.filter("gapped", lambda w: w["first"]))
    )
    plain = lambda w: F.struct(w["n"].alias("n"), w["minus_id"].alias("minus_id"))
    top, whole = F.col("gapped")[0], F.col("whole")

    def of_gapped(word):
        beside = F.when(word["minus_id"] == top["minus_id"], F.get("gapped", F.lit(1))).otherwise(top)
        shorter = F.when(word["first"], whole)
        return F.struct(
            (-word["minus_id"]).alias("id"),
            (F.size("gapped") - 1 + shorter.isNotNull().cast("int")).alias("near"),
            F.array_max(F.array(F.when(beside.isNotNull(), plain(beside)), F.when(shorter.isNotNull(), plain(shorter)))).alias("best"),
        )

    of_whole = F.struct(
        (-whole["minus_id"]).alias("id"),
        F.size("longer").alias("near"),
        F.when(F.size("longer") > 0, plain(F.get("longer", F.lit(0)))).alias("best"),
    )
    found = F.concat(F.transform("gapped", of_gapped), F.when(whole.isNotNull(), F.array(of_whole)).otherwise(F.array()))
    return groups.select(F.inline(found)).where("near > 0").groupBy("id").agg(F.sum("near").alias("n_near"), F.max("best").alias("best"))


def spelling_variants(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO
) -> DataFrame:
    """The usual form of every word in the column ``word``, which has one row per occurrence.

    Words shorter than ``min_length`` characters or seen less than ``min_count`` times are left
    out, as are nulls. Two words are near if they differ by one inserted, deleted or replaced
    character. A word's ``form`` is its most frequent near word (of equal ones the smallest), if
    that is at least ``ratio`` (2 or more) times as frequent, else null. ``root`` follows forms to the last
    one, and is the word itself without any.

    Returns ``word, form, root, n, n_near, form_n``: with the word's count, the number of its near
    words and the form's count. An empty table gives no rows.

    The nodes of a trie of the words and of one of the reversed words are numbered. Near words
    then share a pair of numbers around the differing character, so all of them are found by
    grouping integers, without comparing words. The session needs a checkpoint folder.
    """
    spark = occurrences.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id()
    counts = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    by_word = (
        counts.where(F.col("n") >= min_count).repartitionByRange(parts, "word").sortWithinPartitions("word")
        .select(F.monotonically_increasing_id().alias("id"), "word", "n", part.alias("part")).checkpoint()
    )
    by_end = (
        by_word.select("id", F.reverse("word").alias("word")).repartitionByRange(parts, "word")
        .sortWithinPartitions("word").withColumn("part", part).checkpoint()
    )
    prefixes = _trie_nodes(by_word).withColumnRenamed("nodes", "prefixes")
    suffixes = _trie_nodes(by_end).withColumnRenamed("nodes", "suffixes")
    numbered = by_word.select("id", "word", "n").join(prefixes, "id").join(suffixes, "id")
    near = _near_words(numbered.mapInArrow(_node_pairs, _PAIRS)).checkpoint()

    target = (-F.col("best.minus_id")).alias("to")
    forms = near.select("id", target, F.col("best.n").alias("form_n")).join(by_word.select("id", "n"), "id")
    forms = forms.where(F.col("form_n") >= F.col("n") * ratio).select("id", "to", "form_n").checkpoint()
    roots = forms.select("id", F.col("to").alias("root"))
    steps = 63 / math.log2(ratio)  # counts have 63 bits and grow by the ratio at each step
    while steps > 1:
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root")).checkpoint()
        steps /= 2
    name = lambda column: by_word.select(F.col("id").alias(column), F.col("word").alias(f"{column}_word"))
    named = forms.join(roots, "id").join(name("to"), "to").join(name("root"), "root")
    return (
        by_word.select("id", "word", "n").join(near.select("id", "n_near"), "id", "left").join(named, "id", "left")
        .select(
            "word", F.col("to_word").alias("form"), F.coalesce("root_word", "word").alias("root"),
            "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n",
        )
    )
