"""Building tiles continuously as raster files arrive.

Each batch of new files keeps, per cell, the located file with greatest
``(modificationTime, path)``, drops those that do not beat a file already built by an
earlier batch, renders the rest and publishes them into the live tile table by key. The
keys, paths and times of built tiles are noted in ``log/batch_id=N``, so that late files
of an older delivery never replace a newer tile, whatever order files come in. A batch that
is run again after a crash reads only notes of earlier batches and publishes the same tiles.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reliefmap import schemas
from reliefmap.functions.raster import DEFAULT_SIDE
from reliefmap.operators import locate, rasters
from reliefmap.sources.published import KEY, publish

_LOG_SCHEMA = "zoom int, x int, y int, path string, modificationTime timestamp, batch_id bigint"


def raster_stream(
    spark: SparkSession, path: str, glob: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Raster-file rows arriving as Parquet files under ``path``."""
    reader = spark.readStream.schema(schemas.RASTER_FILES)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def built_log(spark: SparkSession, log: str) -> DataFrame:
    """Key, path and time of every tile built so far, with its batch (empty before the first)."""
    return spark.read.schema(_LOG_SCHEMA).parquet(log)


def _better_files(
    files: DataFrame, spark: SparkSession, log: str, zoom: int, batch_id: int
) -> DataFrame:
    """Key, path and time of each cell's winner in a batch, if it beats all earlier batches."""
    winners = locate.address_tiles(locate.latest_per_cell(files), zoom).select(*KEY, "path", "modificationTime")
    # Only earlier batches count: a replayed batch must not see its own earlier attempt.
    earlier = built_log(spark, log).where(F.col("batch_id") < F.lit(batch_id))
    built = earlier.groupBy(*KEY).agg(F.max(F.struct("modificationTime", "path")).alias("b"))
    return winners.join(F.broadcast(built), KEY, "left").where(
        F.col("b").isNull() | (F.struct("modificationTime", "path") > F.col("b"))
    ).select(winners.columns)


def stream_tileset_build(
    files: DataFrame,
    live: str,
    log: str,
    checkpoint: str,
    zoom: int = locate.DEFAULT_ZOOM,
    side: int = DEFAULT_SIDE,
    available_now: bool = True,
) -> StreamingQuery:
    """Put improving tiles of each batch of arriving raster files into the live table at ``live``.

    Tiles that the live table held before the stream started are replaced whatever their time.
    """
    spark, log = files.sparkSession, log.rstrip("/")
    spark.createDataFrame([], _LOG_SCHEMA).drop("batch_id").write.mode("ignore").parquet(f"{log}/batch_id=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select("path", "name", "modificationTime", "length", "content")
        note = f"{log}/batch_id={batch_id}"
        _better_files(arrived, spark, log, zoom, batch_id).write.mode("overwrite").parquet(note)
        better = spark.read.schema(_LOG_SCHEMA).parquet(note).select(*KEY, "path")
        if better.isEmpty():
            return
        # At most one file per cell of the grid.
        chosen = arrived.join(F.broadcast(better), "path")
        publish(rasters.tile_rows(chosen, side).select(*schemas.TILE_COLUMNS), live)

    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
