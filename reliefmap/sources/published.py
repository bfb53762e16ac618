"""Tile tables that stay readable under one name while new versions are written.

``root`` is the name readers open. Each publication writes its rows to a folder of its own,
``root/v=ID/zoom=Z/block=B``, and then adds one small file to ``root/_published``. That file
lists the partitions that make up the table from now on, and readers take the list with the
greatest number. Adding it is the only step a reader can notice, so a reader sees the table
before or after a publication. Folders that a failed publication leaves behind are in no list.

A block is a square of ``BLOCK`` by ``BLOCK`` tiles. A publication rewrites the blocks that its
tiles touch and takes all others over from the list before it. No file is ever changed or
deleted, so a DataFrame opened earlier keeps reading the version it was opened on.
"""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

KEY = ["zoom", "x", "y"]
LISTS = "_published"
BLOCK = 16


class PublicationConflict(RuntimeError):
    """Another publication to the same table finished first; the table is as that one left it."""


@dataclass(frozen=True)
class Publication:
    """What one publication did: tiles with a new key, tiles with a known key, rows afterwards."""

    added: int
    replaced: int
    live_tiles: int


class _Lists:
    """The numbered partition lists of one table, on any file system that Spark can open."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._folder = f"{str(root).rstrip('/')}/{LISTS}"
        self._files = self._path(self._folder).getFileSystem(self._conf)

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(name)

    def numbers(self) -> list[int]:
        folder = self._path(self._folder)
        if not self._files.exists(folder):
            return []
        names = [status.getPath().getName() for status in self._files.listStatus(folder)]
        return sorted(int(name.removesuffix(".json")) for name in names if name[0].isdigit())

    def latest(self) -> tuple[int, list[dict]]:
        """Number and partitions of the newest list; ``(0, [])`` before the first."""
        numbers = self.numbers()
        if not numbers:
            return 0, []
        stream = self._files.open(self._path(f"{self._folder}/{numbers[-1]:09d}.json"))
        try:
            return numbers[-1], json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def add(self, number: int, partitions: list[dict]) -> None:
        """Write a list under a hidden name and move it to its own, which must be free."""
        hidden = self._path(f"{self._folder}/.{uuid.uuid4().hex}")
        stream = self._files.create(hidden)
        try:
            stream.write(bytearray(json.dumps(partitions).encode()))
        finally:
            stream.close()
        fs = self._jvm.org.apache.hadoop.fs
        options = self._jvm.java.lang.reflect.Array.newInstance(
            self._jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename"), 0
        )
        here = fs.FileContext.getFileContext(hidden.toUri(), self._conf)
        try:
            here.rename(hidden, self._path(f"{self._folder}/{number:09d}.json"), options)
        except Exception as error:
            if number in self.numbers():
                raise PublicationConflict(f"{self._folder} already has list {number}") from error
            raise


def is_published(spark: SparkSession, root: str) -> bool:
    return bool(_Lists(spark, root).numbers())


def _open(spark: SparkSession, root: str, partitions: list[dict], schema: StructType) -> DataFrame:
    if not partitions:
        return spark.createDataFrame([], schema)
    base = str(root).rstrip("/")
    folders = [f"{base}/v={p['v']}/zoom={p['zoom']}/block={p['block']}" for p in partitions]
    placed = StructType([*schema.fields, StructField("v", StringType()), StructField("block", StringType())])
    return spark.read.schema(placed).option("basePath", base).parquet(*folders).select(*schema.fieldNames())


def read_published(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The table as the last finished publication left it."""
    return _open(spark, root, _Lists(spark, root).latest()[1], schema)


def publish(tiles: DataFrame, root: str, whole: bool = False) -> Publication:
    """Put ``tiles`` into the table at ``root`` by key, or make them the whole table.

    ``tiles`` hold one row per ``(zoom, x, y)``, none of them null. They take the place of rows
    with the same key and other rows stay; with ``whole=True`` no earlier row stays, and all
    tiles count as added. If any step fails, the table stays as it was. Raises
    ``PublicationConflict`` if another publication ended meanwhile.

    Only keys and counts per block come to the driver, at most one for each block of the grid.
    """
    spark, schema = tiles.sparkSession, tiles.schema
    lists = _Lists(spark, root)
    number, before = lists.latest()
    block = F.concat_ws("_", F.floor(F.col("x") / BLOCK), F.floor(F.col("y") / BLOCK))
    placed = tiles.withColumn("block", block)
    untouched, rows, n_incoming = [], placed, 0
    if not whole:
        incoming = {(r.zoom, r.block): r["count"] for r in placed.groupBy("zoom", "block").count().collect()}
        n_incoming = sum(incoming.values())
        untouched = [p for p in before if (p["zoom"], p["block"]) not in incoming]
        touched = [p for p in before if (p["zoom"], p["block"]) in incoming]
        if touched:
            kept = _open(spark, root, touched, schema).join(tiles.select(*KEY), KEY, "left_anti")
            rows = placed.unionByName(kept.select(*schema.fieldNames()).withColumn("block", block))
    version = f"p{number + 1}-{uuid.uuid4().hex[:12]}"
    folder = f"{str(root).rstrip('/')}/v={version}"
    rows.repartition("zoom", "block").sortWithinPartitions(*KEY).write.partitionBy("zoom", "block").parquet(folder)
    where = StructType([StructField("zoom", IntegerType()), StructField("block", StringType())])
    written = spark.read.schema(where).parquet(folder).groupBy("zoom", "block").count().collect()
    fresh = [{"v": version, "zoom": r.zoom, "block": r.block, "tiles": r["count"]} for r in written]
    lists.add(number + 1, untouched + fresh)
    total = lambda partitions: sum(p["tiles"] for p in partitions)
    live = total(untouched) + total(fresh)
    if whole:
        return Publication(live, 0, live)
    added = live - total(before)
    return Publication(added, n_incoming - added, live)
