"""Tile tables: Parquet, partitioned by ``zoom``, read with the fixed tile schema."""

from pyspark.sql import DataFrame, SparkSession

from reliefmap import schemas
from reliefmap.sources.published import is_published, read_published


def read_tiles(spark: SparkSession, path: str) -> DataFrame:
    """The tile table at ``path`` with columns in the fixed tile order.

    ``path`` is a published table (see ``sources.published``) or a plain Parquet folder. The
    explicit schema lets an empty table load, and lets a filter on ``zoom`` prune partitions.
    """
    if is_published(spark, path):
        return read_published(spark, path, schemas.TILES)
    return spark.read.schema(schemas.TILES).parquet(path).select(*schemas.TILE_COLUMNS)
