"""Jobs on request paths and tile tables at the edges of what they accept."""

import pytest
from tests.conftest import data_dir
from pyspark.sql import functions as F

from reliefmap import jobs
from reliefmap.operators import common
from reliefmap.plans import tileset

EDGE_PATHS = [
    "/api.tiles/7/1/-9223372036854775808",
    "/api.tiles/7/-2147483648/46",
    "/api.tiles/7/1/2147483828",
]
LOG_JOBS = [
    "resolve_requests", "fetch_tiles", "fill_missing_tiles", "serve_tile_requests", "request_outcome_counts",
    "daily_hit_ratio", "top_requested_tiles", "approx_heavy_tiles", "missing_tile_demand", "malformed_requests",
    "requests_per_zoom", "session_summary", "cache_warm_list", "request_heat_blocks", "daily_top_tiles",
    "fixable_misses", "rebuilt_hit_ratio", "nearest_stored_tile", "daily_served_bytes",
]


@pytest.fixture(scope="module")
def edge_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    for name in ("dem_files", "tile_store"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    log = spark.read.parquet(f"{data_dir('sf0.001')}/tile_requests.parquet")
    first = log.limit(1)
    for i, path in enumerate(EDGE_PATHS):  # made up for the test
        log = log.union(first.withColumns({"request_path": F.lit(path), "request_id": F.lit(-1 - i).cast("bigint")}))
    log.coalesce(1).write.parquet(f"{folder}/tile_requests.parquet")
    return folder


@pytest.mark.parametrize("name", LOG_JOBS)
def test_log_jobs_accept_extreme_numbers(spark, edge_tables, name):
    getattr(jobs, name)(spark, edge_tables).collect()


def test_running_sum_over_many_partitions(spark):
    rows = spark.range(60_000).select(F.xxhash64("id").alias("k"), (F.col("id") % 7).alias("v"))
    got = common.ranked_running_sum(rows, ["k"], "v", 16).orderBy("k").collect()
    total = 0
    for rank, row in enumerate(got, 1):
        total += row["v"]
        assert (row["rank"], row["cum"]) == (rank, total)


def test_failed_write_keeps_the_earlier_table(spark, tmp_dir):
    tiles = spark.read.parquet(f"{data_dir('sf0.001')}/tile_store.parquet")
    path = f"{tmp_dir}/tiles"
    tileset.replace_tileset(tiles, path)
    before = spark.read.parquet(path).count()
    broken = tiles.withColumn("row_key", F.raise_error(F.lit("broken on purpose")).cast("string"))
    with pytest.raises(Exception, match="broken on purpose"):
        tileset.replace_tileset(broken, path)
    assert spark.read.parquet(path).count() == before > 0


def test_tied_incoming_tiles_give_one_row(spark):
    tiles = spark.read.parquet(f"{data_dir('sf0.001')}/tile_store.parquet")
    one = tiles.limit(1).withColumns({"path": F.lit(None).cast("string"), "modificationTime": F.lit(None).cast("timestamp")})
    tied = one.union(one).union(one.withColumn("image", F.encode(F.lit("other"), "utf-8")))
    merged = tileset.upsert_tiles(tiles, tied)
    assert merged.count() == tiles.count()
    assert merged.select("zoom", "x", "y").distinct().count() == tiles.count()
