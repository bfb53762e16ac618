"""Near-duplicate classes: a similarity join by a forest of MinHash prefix tries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reliefmap.jobs import ensure_checkpoint_dir
from reliefmap.llm.pieces import NO_ID, WORDS, mix, rows_of, symbols, window_hashes
from reliefmap.operators.regions import connect

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.995
TREES, DEPTH = 16, 8
NEIGHBOURS = 3
BITS = 1024
# Texts, and shingles of all of them, in one block of a class: two blocks are compared at a time.
BLOCK_TEXTS, BLOCK_SHINGLES = 1_000, 2_000_000
_COLUMNS = 4096  # shingles that a comparison of blocks looks at together
NODE = "struct<node: long, hash: long>"  # a text's id and the hash of its content
_FACTORS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64))[:, None] | np.uint64(1)


def shingles(text: bytes) -> np.ndarray:
    """Distinct hashed runs of five words, sorted; a shorter text is one run."""
    words = symbols(text, WORDS)
    return np.unique(mix(window_hashes(words, min(SHINGLE, len(words))))) if len(words) else words


def set_key(runs: np.ndarray) -> int:
    """Equal for texts with equal sets of shingles; 0 for texts without words."""
    return int(mix(runs ^ np.uint64(len(runs))).sum().view(np.int64)) if len(runs) else 0


def bitmap(runs: np.ndarray) -> np.ndarray:
    """One bit for each value of the first ten bits of a shingle's hash, set where a shingle has it."""
    held = np.zeros(BITS, np.uint8)
    held[runs >> np.uint64(54)] = 1
    return np.packbits(held).view(np.int64)


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Longest prefix at which pairs of this similarity still meet in some tree often enough.

    Prefixes are shortened from the full depth until the share of pairs that agree on one in
    at least one tree reaches ``recall``.
    """
    for length in range(DEPTH, 1, -1):
        if 1 - (1 - similarity**length) ** TREES >= recall:
            return length
    return 1


def _identity() -> Column:
    """Tells texts apart by id and content, as ids may be missing or shared."""
    return F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("node"), F.xxhash64("text").alias("hash")).cast(NODE)


def _sketch(length: int):
    """Per text ``n``: its set key, size and bitmap and, for each tree, the hashed prefix and the value after it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, bits, prefixes, rests = [], [], [], [], []
            for text, _ in rows_of(batch):
                runs = shingles(text)
                least = np.full(TREES * DEPTH, np.iinfo(np.uint64).max)
                for begin in range(0, len(runs), 4096):
                    least = np.minimum(least, (runs[begin : begin + 4096] * _FACTORS).min(axis=1))
                tree = least.reshape(TREES, DEPTH)
                prefix = mix(np.arange(TREES, dtype=np.uint64))
                for level in range(length):
                    prefix = mix(prefix ^ tree[:, level])
                keys.append(set_key(runs))
                sizes.append(len(runs))
                bits.append(bitmap(runs))
                prefixes.append(prefix.view(np.int64))
                rests.append((tree[:, min(length, DEPTH - 1)] >> np.uint64(1)).view(np.int64))
            if keys:
                ends = np.arange(len(keys) + 1, dtype=np.int32)
                lists = [
                    pa.ListArray.from_arrays(pa.array(ends * len(x[0])), pa.array(np.concatenate(x)))
                    for x in (bits, prefixes, rests)
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("n"), pa.array(keys), pa.array(sizes), *lists],
                    names=["n", "key", "size", "bits", "prefixes", "rests"],
                )

    return run


def _verify(similarity: float):
    """Pairs whose shingle sets have at least this Jaccard similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, np.empty(0, np.uint64)
        for batch in batches:
            alike = []
            for text, _, v, other in rows_of(batch):
                if v.as_py() != last:
                    last, left = v.as_py(), shingles(other.as_py() or b"")
                right = shingles(text)
                both = len(np.intersect1d(left, right, assume_unique=True))
                alike.append(both >= similarity * (len(left) + len(right) - both))
            yield batch.select(["u", "v"]).filter(pa.array(alike, pa.bool_()))

    return run


def _links(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``u, v`` with ``u > v``: the pairs ``a, b`` of texts that are similar enough.

    Both joins name the columns of ``texts`` alike, so that Spark deals out the texts once for both.
    """
    each = pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    return (
        each.join(texts.select(F.col("n").alias("u"), F.col("text").alias("one")), "u")
        .join(texts.select(F.col("n").alias("v"), F.col("text").alias("other")), "v")
        .select(F.col("one").alias("text"), "u", "v", F.encode("other", "utf-8").alias("other"))
        .mapInArrow(_verify(similarity), f"u {NODE}, v {NODE}")
        .checkpoint()
    )


def _neighbours(nodes: DataFrame) -> DataFrame:
    """Pairs ``a, b``: each text with the ones before it in its tries, and with the first of its prefix."""
    filed = nodes.select("n", F.explode(F.arrays_zip("prefixes", "rests")).alias("t"))
    trie = Window.partitionBy("t.prefixes").orderBy("t.rests", "n")
    near = F.array(F.first("n").over(trie), *[F.lag("n", k).over(trie) for k in range(1, NEIGHBOURS + 1)])
    return (
        filed.select(F.col("n").alias("a"), F.array_distinct(F.array_compact(near)).alias("near"))
        .select("a", F.explode("near").alias("b"))
        .where("a != b")
    )


def _undecided(nodes: DataFrame, centres: DataFrame) -> DataFrame:
    """``prefix, n, size, bits, class`` of prefixes with several classes, where neighbours were not all pairs.

    Sizes and bitmaps are added last, as each text is repeated for all of its prefixes before.
    """
    prefix = Window.partitionBy("prefix")
    placed = nodes.join(centres, F.col("n") == F.col("u"), "left").select(
        "n", F.coalesce("label", "n").alias("class"), F.explode("prefixes").alias("prefix")
    )
    return (
        placed.withColumns({"texts": F.count("n").over(prefix), "least": F.min("class").over(prefix), "most": F.max("class").over(prefix)})
        .where((F.col("texts") > NEIGHBOURS + 1) & (F.col("least") < F.col("most")))
        .join(nodes.select("n", "size", "bits"), "n")
        .select("prefix", "n", "size", "bits", "class")
        .checkpoint()
    )


def _may_be_similar(a: str, b: str, similarity: float) -> Column:
    """False only for texts whose bitmaps prove that they are not similar.

    Every bit that one text has and the other lacks stands for at least one shingle that they
    do not share. The half absorbs rounding.
    """
    bits = F.zip_with(f"{a}.bits", f"{b}.bits", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    unshared = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    return unshared <= (1 - similarity) / (1 + similarity) * (F.col(f"{a}.size") + F.col(f"{b}.size")) + 0.5


def _between_classes(undecided: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` that share a prefix but not yet a class, and may be similar by their bits.

    Every text outside the most common class of a prefix meets the texts of other classes.
    """
    sizes = undecided.groupBy("prefix", "class").agg(F.count("n").alias("texts"))
    common = sizes.groupBy("prefix").agg(F.max(F.struct("texts", "class")).alias("common"))
    text = F.struct("n", "size", "bits", "class")
    others = undecided.join(common, "prefix").where(F.col("class") != F.col("common.class")).select("prefix", text.alias("a"))
    candidates = undecided.select(F.col("prefix").alias("p"), text.alias("b"))
    meet = (F.col("prefix") == F.col("p")) & (F.col("a.class") != F.col("b.class"))
    return others.join(candidates, meet & _may_be_similar("a", "b", similarity)).select(
        F.col("a.n").alias("a"), F.col("b.n").alias("b")
    )


def _compare_blocks(similarity: float):
    """Per text of two blocks (or of one, ``low = high``): how many of the other block are similar to it."""

    def run(table: pa.Table) -> pa.Table:
        sets = [shingles(text or b"") for text in table["text"].cast(pa.large_binary()).to_pylist()]
        low, high, block = (table[name].to_numpy() for name in ("low", "high", "block"))
        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        sizes = np.array([len(x) for x in sets])
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = times > 1  # the others can't be in two texts
        here = shared[column]
        column, row = (np.cumsum(shared) - 1)[column[here]], np.repeat(np.arange(len(sets)), sizes)[here]
        order = np.argsort(column)
        column, row = column[order], row[order]
        both, width = np.zeros((len(a), len(b))), int(shared.sum())
        for begin in range(0, width, _COLUMNS):
            first, last = np.searchsorted(column, [begin, begin + _COLUMNS])
            held = np.zeros((len(sets), min(_COLUMNS, width - begin)), np.float32)
            held[row[first:last], column[first:last] - begin] = 1
            both += held[a] @ held[b].T
        alike = both >= similarity * (sizes[a][:, None] + sizes[b] - both)
        links = np.zeros(len(sets), np.int64)
        if low[0] == high[0]:
            links += alike.sum(axis=1) - 1  # not with itself
        else:
            links[a], links[b] = alike.sum(axis=1), alike.sum(axis=0)
        return pa.table({"n": table["n"], "n_links": links})

    return run


def _count_links(nodes: DataFrame, links: DataFrame, centres: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``n, n_links``: how many texts are similar to each text of a class with several.

    Similar texts are in one class. Where all pairs of a class are known links, there is nothing
    to compare. Other classes are dealt into blocks, and each pair of blocks is one group.
    """
    centre = centres.select(F.col("label").alias("n"), F.col("label").alias("class")).distinct()
    members = centres.select(F.col("u").alias("n"), F.col("label").alias("class")).unionByName(centre)
    known = links.join(centres, "u").groupBy(F.col("label").alias("class")).agg(F.count(F.lit(1)).alias("known"))
    sizes = members.join(nodes.select("n", "size"), "n").groupBy("class").agg(
        F.count(F.lit(1)).alias("texts"), F.sum("size").alias("shingles")
    )
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("shingles") / BLOCK_SHINGLES))
    placed = members.join(sizes.join(known, "class"), "class").withColumn("blocks", blocks).checkpoint()
    complete = F.col("known") * 2 == F.col("texts") * (F.col("texts") - 1)
    dealt = (
        placed.where(~complete)
        .select("n", "class", "blocks", F.pmod(F.xxhash64("n"), "blocks").alias("block"))
        .select("n", "class", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
        .select("n", "class", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    counted = (
        dealt.join(texts, "n")
        .groupBy("class", "low", "high")
        .applyInArrow(_compare_blocks(similarity), f"n {NODE}, n_links long")
        .groupBy("n")
        .agg(F.sum("n_links").alias("n_links"))
    )
    return placed.where(complete).select("n", (F.col("texts") - 1).alias("n_links")).unionByName(counted)


def _classify(docs: DataFrame, similarity: float) -> tuple[DataFrame, ...]:
    """Texts with candidates, sketches of all rows, one node for each set of shingles, links, and the least node of each other one."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("text", _identity().alias("n"))
    sketches = texts.mapInArrow(
        _sketch(prefix_length(similarity)), f"n {NODE}, key long, size long, bits array<long>, prefixes array<long>, rests array<long>"
    ).checkpoint()
    nodes = (
        sketches.where("key != 0")
        .groupBy("key")
        .agg(F.min(F.struct("n", "size", "bits", "prefixes", "rests")).alias("m"), F.count(F.lit(1)).alias("n_copies"))
        .select("key", "m.*", "n_copies")
        .checkpoint()
    )
    pairs = _neighbours(nodes).distinct().checkpoint()
    # Every text that shares a prefix is in some pair; the others are never compared.
    candidates = pairs.select(F.explode(F.array("a", "b")).alias("n")).distinct()
    texts = texts.join(candidates, "n", "left_semi").dropDuplicates(["n"]).checkpoint()
    near = _links(pairs, texts, similarity)
    centres = connect(near)
    met = nodes.join(candidates, "n", "left_semi")
    between = _links(_between_classes(_undecided(met, centres), similarity), texts, similarity)
    centres = connect(centres.select("u", F.col("label").alias("v")).unionByName(between))
    return texts, sketches, nodes, near.unionByName(between), centres


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class of near-duplicates of every document: ``doc_id, class_id, class_key, n_links, n_copies``.

    Texts are sets of five-word shingles. Texts with equal sets are copies, and only the one
    with the smallest id goes on. Its MinHash signature is filed in several tries, and texts
    that agree on a prefix of the length that ``prefix_length`` finds are candidates. Each is
    first compared with its nearest neighbours in the trie and with the first text of the
    prefix, which joins large groups of near copies by a few links for each member. Candidates
    that are still in different classes are then compared as well, so that no link between
    classes is lost, unless bitmaps of their shingles already prove that they differ too much. Pairs are verified on the whole shingle sets.

    ``class_id`` is the smallest id of the class and ``class_key`` the hash of the text that has
    it: different texts may share an id or have none, so only both together name a class.
    ``n_links`` is the number of texts with other sets in the class that are similar to this one,
    for which all texts of a class are compared, and ``n_copies`` the number of rows with the
    same set. Null and blank texts are classes of their own. Null ids count as the smallest id.
    """
    texts, sketches, nodes, links, centres = _classify(docs, similarity)
    counts = _count_links(nodes, links, centres, texts, similarity)
    classes = (
        nodes.select("n", "key", "n_copies")
        .join(centres.withColumnRenamed("u", "n"), "n", "left")
        .join(counts, "n", "left")
        .select("key", "n_copies", "n_links", F.coalesce("label", "n").alias("class"))
    )
    return (
        sketches.select("n", "key")
        .join(classes, "key", "left")
        .withColumn("class", F.coalesce("class", "n"))
        .select(
            F.nullif("n.node", F.lit(NO_ID)).alias("doc_id"),
            F.nullif("class.node", F.lit(NO_ID)).alias("class_id"),
            F.col("class.hash").alias("class_key"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"),
        )
    )


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """The document of each near-duplicate class that gave it its id, with all columns.

    Rows that repeat such a document's id and text go as well. Rows without an id are
    compared like all others.
    """
    _, sketches, nodes, _, centres = _classify(docs, SIMILARITY)
    first = nodes.select("n").join(centres.select(F.col("u").alias("n")), "n", "left_anti")
    first = first.unionByName(sketches.where("key = 0").select("n").distinct())
    named = docs.withColumn("_n", _identity())
    return named.join(first.withColumnRenamed("n", "_n"), "_n", "left_semi").dropDuplicates(["_n"]).select(*[f"`{c}`" for c in docs.columns])
