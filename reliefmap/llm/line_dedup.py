"""Removes lines that several documents share, keeping them in the newest document only."""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from reliefmap.jobs import output_folder
from reliefmap.llm.text import SPACE

BATCHES = 6
RUNS_PER_LEVEL = 3
HOT_SHARE = 10_000  # a line is hot if more than one in so many lines of the corpus equals it

_KEY = ["a", "b"]
_KEYS = StructType().add("a", ArrayType(LongType())).add("b", ArrayType(LongType()))
_LEFT = StructType().add("n_lines", "long").add("n_dropped", "long").add("text", "string")


def line_digests(text: str | None, min_chars: int) -> list[bytes | None]:
    """Digest of every line, ignoring outer white space and the case of A-Z; None if it is short.

    A null text has one empty line, as an empty one does.
    """
    digests = []
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        key = line.strip(SPACE.encode()).lower()  # of bytes: only A-Z have another case
        long_enough = len(key) >= min_chars and len(key.decode("utf-8", "surrogatepass")) >= min_chars
        digests.append(hashlib.blake2b(key, digest_size=16).digest() if long_enough else None)
    return digests


def _line_keys(text: Column, min_chars: int) -> Column:
    """The distinct digests of a text's lines, as two arrays of halves."""

    @F.arrow_udf(_KEYS)
    def _keys(texts: pa.Array) -> pa.Array:
        found = [list({d for d in line_digests(t, min_chars) if d}) for t in texts.to_pylist()]
        halves = np.frombuffer(b"".join(d for digests in found for d in digests), "<i8").reshape(-1, 2)
        starts = pa.array(np.cumsum([0] + [len(digests) for digests in found]), pa.int32())
        sides = [pa.ListArray.from_arrays(starts, pa.array(np.ascontiguousarray(halves[:, i]))) for i in (0, 1)]
        return pa.StructArray.from_arrays(sides, _KEY)

    return _keys(text)


def _without_lines(text: Column, dropped: Column, min_chars: int) -> Column:
    """The text without the lines whose digests are among ``dropped``, and line counts."""

    @F.arrow_udf(_LEFT)
    def _left(texts: pa.Array, gone: pa.Array) -> pa.Array:
        rows = []
        for t, halves in zip(texts.to_pylist(), gone.to_pylist()):
            lines = (t or "").split("\n")
            kept = lines
            if halves:
                digests = {int(h["a"]).to_bytes(8, "little", signed=True) + int(h["b"]).to_bytes(8, "little", signed=True) for h in halves}
                kept = [line for line, digest in zip(lines, line_digests(t, min_chars)) if digest not in digests]
            rows.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
        columns = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["n_lines", "n_dropped", "text"]
        )

    return _left(text, dropped)


class LineRuns:
    """Every line seen so far, as sorted runs of digests in levels.

    A run is a table bucketed and sorted by digest, with ``holder``, the id of the document that
    keeps the line, and ``docs``, the number of documents with it. Batches come newest first. A
    batch is merged against the runs bucket by bucket. Lines found in none of them are new and
    get their holder from the batch; of the others only the count is kept. The result is the
    next run. When a level holds ``RUNS_PER_LEVEL`` runs, they are compacted into one of the
    next level, so a line is rewritten once per level and not once per batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._levels: list[list[str]] = [[]]
        self._tables: list[str] = []

    def _write(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        dealt = run.repartition(self._buckets, *_KEY)
        dealt.write.bucketBy(self._buckets, *_KEY).sortBy(*_KEY).option("path", f"{self._folder}/{name}").saveAsTable(name)
        self._tables.append(name)
        return name

    def _merged(self, runs: list[str]) -> DataFrame:
        # Read as files: with equal buckets, Spark 4.1 takes a union for dealt by key, which it is not.
        schema = self._spark.table(runs[0]).schema
        rows = self._spark.read.schema(schema).parquet(*[f"{self._folder}/{name}" for name in runs])
        return rows.groupBy(*_KEY).agg(F.max("holder").alias("holder"), F.sum("docs").alias("docs"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``doc_id, a, b``, one row per document and line."""
        own = lines.groupBy(*_KEY).agg(F.max("doc_id").alias("holder"), F.count(F.lit(1)).alias("docs"))
        for name in [name for level in self._levels for name in level]:
            seen = self._spark.table(name).select(*_KEY, F.lit(True).alias("seen"))
            own = own.join(seen, _KEY, "left").withColumn("holder", F.when(F.col("seen").isNull(), F.col("holder"))).drop("seen")
        self._levels[0].append(self._write(own))
        for level, runs in enumerate(self._levels):
            if len(runs) == RUNS_PER_LEVEL:
                if level + 1 == len(self._levels):
                    self._levels.append([])
                self._levels[level + 1].append(self._write(self._merged(runs)))
                self._levels[level] = []

    def lines(self) -> DataFrame:
        """``a, b, holder, docs`` of every line."""
        return self._merged([name for level in self._levels for name in level])

    def forget(self) -> None:
        """Take the runs out of the session's catalog; their files stay."""
        for name in self._tables:
            self._spark.sql(f"DROP TABLE {name}")


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = BATCHES
) -> DataFrame:
    """``docs`` with ``text`` freed of shared lines, and ``n_lines`` and ``n_dropped`` added.

    Lines are compared without white space at their ends and with A-Z in lower case. A line of
    at least ``min_chars`` characters in at least ``min_docs`` documents stays only in the one
    with the largest ``doc_id``, with all its repeats there. ``n_lines`` counts the lines before
    that. A null text counts as one empty line and becomes empty.

    Every row is a document. Rows that share an id keep a line together. A null id is smaller
    than all others. Input columns named ``n_lines`` or ``n_dropped`` are replaced.

    The corpus is cut into ``batches`` ranges of ids, which pass through ``LineRuns`` from the
    newest to the oldest. The session needs a checkpoint folder.
    """
    spark = docs.sparkSession
    folder = output_folder(spark, "lines")
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    row = F.xxhash64("doc_id", "text")  # tells rows with one id apart
    cuts = docs.select(doc_id.alias("doc_id")).agg(
        F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000).alias("at")
    ).first()["at"] or []
    batch = reduce(lambda n, cut: n + (doc_id > cut).cast("int"), sorted(set(cuts)), F.lit(0))
    keyed = docs.select(batch.alias("batch"), doc_id.alias("doc_id"), row.alias("row"), _line_keys(F.col("text"), min_chars).alias("keys"))
    lines = keyed.select("batch", "doc_id", "row", F.inline(F.arrays_zip(F.col("keys.a").alias("a"), F.col("keys.b").alias("b"))))
    schema = lines.drop("batch").schema
    lines.write.partitionBy("batch").parquet(f"{folder}/found")
    runs = LineRuns(spark, folder)
    for number in range(len(set(cuts)), -1, -1):
        runs.add(spark.read.schema(lines.schema).parquet(f"{folder}/found").where(F.col("batch") == number).select(*schema.names))
    known = runs.lines()
    known.write.parquet(f"{folder}/known")
    runs.forget()

    known = spark.read.schema(known.schema).parquet(f"{folder}/known")
    total = known.agg(F.sum("docs")).first()[0] or 0
    shared = known.where(F.col("docs") >= min_docs)
    found = spark.read.schema(lines.schema).parquet(f"{folder}/found").drop("batch")
    hot = F.col("docs") * HOT_SHARE > total
    # Fewer than HOT_SHARE lines can be hot.
    often = F.broadcast(shared.where(hot))
    repeated = found.join(often, _KEY).unionByName(
        found.join(often.select(*_KEY), _KEY, "left_anti").join(shared.where(~hot), _KEY)
    )
    gone = (
        repeated.where("doc_id < holder").groupBy("doc_id", "row")
        .agg(F.collect_list(F.struct(*_KEY)).alias("gone"))
        .select(F.col("doc_id").alias("_doc"), F.col("row").alias("_row"), "gone")
    )
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    marked = docs.select(F.struct(*others).alias("_in"), doc_id.alias("_doc"), row.alias("_row")).join(gone, ["_doc", "_row"], "left")
    left = marked.select("_in", _without_lines(F.col("_in.text"), F.col("gone"), min_chars).alias("_left"))
    texts = [F.col("_left.text").alias(c) if c == "text" else F.col(f"_in.`{c}`") for c in others]
    return left.select(*texts, "_left.n_lines", "_left.n_dropped")
