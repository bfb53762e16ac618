"""Mix sources to target weights by hash-seeded Poisson replication."""

from __future__ import annotations

import math
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

# More sources than this are joined by a shuffle instead of a broadcast.
SMALL_TABLE_ROWS = 100_000


_TABLE = StructType().add("first", "long").add("cdf", ArrayType(DoubleType()))


@F.pandas_udf(_TABLE)
def _poisson_table(rate: pd.Series) -> pd.DataFrame:
    """Cumulative Poisson probabilities around each mean; the mass left out is below 1e-15."""
    rows = []
    for mean in rate:
        spread = 12 * math.sqrt(mean) + 20
        first, last = max(0, int(mean - spread)), int(mean + spread)
        total, cdf = 0.0, []
        for k in range(first, last + 1):
            log_mean = math.log(mean) if mean > 0 else -math.inf
            total += math.exp((k * log_mean if k else 0.0) - mean - math.lgamma(k + 1))
            cdf.append(total)
        rows.append((first, cdf))
    return pd.DataFrame(rows, columns=["first", "cdf"])


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """``source, rows, rate``: how often to repeat a source's documents on average.

    ``weights`` maps sources to shares of the mix (any positive scale). Sources it does
    not name get no share; without ``weights`` every source gets the same. The rates keep
    the expected number of rows equal to the input's. A null source is a source of its own.
    """
    sizes = docs.groupBy(F.col("source")).agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        weight = F.lit(1.0)
    else:
        pairs = [F.lit(x) for item in weights.items() for x in (item[0], float(item[1]))]
        weight = F.coalesce(F.create_map(*pairs)[F.col("source")], F.lit(0.0)) if pairs else F.lit(0.0)
    sized = sizes.withColumn("weight", weight)
    whole = sized.agg(F.sum("rows").alias("all_rows"), F.sum("weight").alias("all_weight"))
    # One row, whatever the input.
    return sized.join(F.broadcast(whole)).select(
        "source",
        "rows",
        F.coalesce(
            F.try_divide(F.col("weight") * F.col("all_rows"), F.col("all_weight") * F.col("rows")),
            F.lit(0.0),
        ).alias("rate"),
    )


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = 17
) -> DataFrame:
    """Repeat or drop documents so that sources meet their target weights, in random order.

    A document's number of copies is a Poisson draw whose mean is its source's rate
    (see ``repetition_rates``). The draw inverts the distribution at a hash of the seed,
    ``doc_id`` and text, so a rerun or a lost executor gives the same copies, and each
    document is decided alone. The copies are dealt to partitions and sorted there by a
    second hash, which is a shuffle of the whole mix.

    Returns the columns of ``docs`` and ``copy`` (1, 2, ...), which replaces an input column
    of that name. Null ids and texts count as values. Identical rows get the same draw.
    An empty table gives an empty mix.
    """
    rates = repetition_rates(docs, weights).select(
        F.col("source").alias("_source"), _poisson_table("rate").alias("_table")
    )
    if rates.limit(SMALL_TABLE_ROWS + 1).count() <= SMALL_TABLE_ROWS:
        rates = F.broadcast(rates)
    kept = [F.col(f"_doc.`{c}`").alias(c) for c in docs.columns if c != "copy"]
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_doc.doc_id", "_doc.text"), 11) * F.lit(2.0**-53)
    drawn = (
        docs.select(F.struct("*").alias("_doc"))
        .join(rates, F.col("_doc.source").eqNullSafe(F.col("_source")))
        .withColumn("_u", draw)
        .withColumn(
            "_copies",
            F.col("_table.first") + F.size(F.filter("_table.cdf", lambda c: c < F.col("_u"))),
        )
        .where("_copies > 0")
        .select("_doc", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("copy"))
        .withColumn("_order", F.xxhash64(F.lit(seed + 1), "_doc.doc_id", "_doc.text", "copy"))
    )
    return (
        drawn.repartition("_order").sortWithinPartitions("_order").select(*kept, "copy")
    )
