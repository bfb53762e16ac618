"""Small shared helpers for join strategy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of key-only data (a few integers or a short text per row) that are cheap
# to ship to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``limit`` rows, else ``df`` unchanged.

    The size is checked with a ``limit(n + 1).count()`` job, which stops after
    ``n + 1`` rows; above the bound Spark plans a shuffle join instead.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def ranked_running_sum(df: DataFrame, order: list, value: str, partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (1, 2, ... in ``order``) and ``cum`` (running sum of ``value``).

    A global ordered window would pull every row into one task. Instead rows are
    range-partitioned by ``order``, ranked and summed within each partition, and
    shifted by the counts and sums of all earlier partitions, taken from a table
    with one row per partition. Both read one reliable checkpoint, because Spark
    would choose new partition bounds each time it ran the split.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    parts = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_pid").orderBy(*order)
    local = parts.withColumns(
        {
            "_rank": F.row_number().over(within),
            "_cum": F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    totals = parts.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_s0"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumns({"rank": F.col("_rank") + F.col("_n0"), "cum": F.col("_cum") + F.col("_s0")})
        .drop("_pid", "_rank", "_cum", "_n0", "_s0")
    )
