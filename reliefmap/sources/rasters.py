"""Raster files: one row per whole file, ``path, name, modificationTime, length, content``.

Rasters come either as a folder of files, read with Spark's ``binaryFile`` source,
or as a Parquet table that already holds one row per file in that layout. Both
give the same columns, and the base ``name`` always comes from the path.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefmap import schemas


def glob_regex(glob: str) -> str:
    """Anchored, case-sensitive regex of a file-name glob (``*`` any run, ``?`` one)."""
    parts = []
    for ch in glob:
        if ch == "*":
            parts.append(".*")
        elif ch == "?":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "^" + "".join(parts) + r"\z"


def base_name(path: Column) -> Column:
    """Text after the last ``/`` of a path."""
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def read_raster_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of raster files, read with the fixed raster-file schema."""
    return spark.read.schema(schemas.RASTER_FILES).parquet(path)


def scan_raster_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """A folder of raster files, searched recursively, one row per file.

    Spark's ``binaryFile`` source does not return zero-byte files or names that
    start with ``_`` or ``.``; those never reach the build.
    """
    reader = (
        spark.read.format("binaryFile")
        .schema(schemas.BINARY_FILES)
        .option("recursiveFileLookup", "true")
    )
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path)
    return files.select(
        "path", base_name(F.col("path")).alias("name"), "modificationTime", "length", "content"
    )


def scan_rasters(
    spark: SparkSession, path: str, glob: str | None = None, layout: str = "table"
) -> DataFrame:
    """Raster files under ``path``, keeping those whose base name matches ``glob``.

    ``layout`` is ``"table"`` for a Parquet table of files or ``"files"`` for a
    folder of raster files. The glob filter is on the name column, so Spark can
    prune content it never needs.
    """
    if layout == "files":
        return scan_raster_files(spark, path, glob)
    if layout != "table":
        raise ValueError(f"unknown raster layout {layout!r}")
    files = read_raster_table(spark, path)
    if glob is not None:
        files = files.where(F.col("name").rlike(glob_regex(glob)))
    return files
