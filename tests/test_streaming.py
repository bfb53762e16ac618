"""Streaming jobs: the final sink equals the batch job, across a stop and restart."""

import os
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reliefmap import jobs, schemas
from reliefmap.operators import lookup, request_log
from reliefmap.plans import serving, tileset
from reliefmap.sources.requests import read_request_log
from reliefmap.sources.tiles import read_tiles
from reliefmap.streaming import requests as sreq
from reliefmap.streaming import tileset as stile
from tests.conftest import data_dir


def split_into_files(table_path, folder, parts, reverse=False):
    """Copy a table into ``parts`` Parquet files, in row order, with rising file times."""
    table = pq.read_table(table_path)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    if reverse:
        chunks.reverse()
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def stage(paths, folder, upto):
    """Make the first ``upto`` files visible in the stream's source folder."""
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        dst = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(dst):
            os.link(p, dst)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def rows(df, cols):
    return sorted(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in df.select(*cols).collect())


def test_stream_dedupe_survives_restart(spark, tmp_dir):
    tables = data_dir("sf0.01")
    paths = split_into_files(os.path.join(tables, jobs.TILE_REQUESTS), f"{tmp_dir}/all", 6)
    src, sink, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/sink", f"{tmp_dir}/ckpt"
    for upto in (2, 6):
        stage(paths, src, upto)
        lines = sreq.request_stream(spark, src, files_per_trigger=1)
        run(sreq.stream_dedupe_request_log(lines, sink, ckpt))
    got = read_request_log(spark, sink)
    want = request_log.dedupe_request_log(jobs.request_lines(spark, tables))
    assert got.count() == want.count()
    assert rows(got, schemas.REQUEST_COLUMNS) == rows(want, schemas.REQUEST_COLUMNS)


def test_stream_responses_survive_restart(spark, tmp_dir):
    tables = data_dir("sf0.01")
    paths = split_into_files(os.path.join(tables, jobs.TILE_REQUESTS), f"{tmp_dir}/all", 5)
    src, sink, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/sink", f"{tmp_dir}/ckpt"
    store = jobs.tile_table(spark, tables)
    image = serving.default_tile(jobs.TABLE_SIDE)
    for upto in (3, 5):
        stage(paths, src, upto)
        run(sreq.stream_tile_responses(sreq.request_stream(spark, src, files_per_trigger=2), store, sink, ckpt, image))
    cols = ["request_id", "tile_key", "status", "content_type", "image"]
    got = spark.read.parquet(sink)
    want = serving.serve_tile_requests(jobs.request_lines(spark, tables), store, image)
    assert rows(got, cols) == rows(want, cols)


def test_stream_window_outcomes_count_late_lines_once(spark, tmp_dir):
    tables = data_dir("sf0.01")
    paths = split_into_files(os.path.join(tables, jobs.TILE_REQUESTS), f"{tmp_dir}/all", 6)
    src = f"{tmp_dir}/src"
    store = jobs.tile_table(spark, tables)
    for upto in (3, 6):
        stage(paths, src, upto)
        run(sreq.stream_dedupe_request_log(
            sreq.request_stream(spark, src, files_per_trigger=1), f"{tmp_dir}/dedup", f"{tmp_dir}/c1"))
        run(sreq.stream_window_outcomes(
            sreq.request_stream(spark, f"{tmp_dir}/dedup"), store, f"{tmp_dir}/win", f"{tmp_dir}/c2"))
    got = sreq.final_window_outcomes(spark, f"{tmp_dir}/win")
    once = request_log.requests_once(jobs.request_lines(spark, tables), "request_path", "requested_at")
    classified = lookup.with_status(lookup.with_key(once.where(F.col("requested_at").isNotNull())), store)
    want = classified.groupBy(F.window("requested_at", "5 minutes").start.alias("window_start"), "status").agg(
        F.count(F.lit(1)).alias("requests"))
    cols = ["window_start", "status", "requests"]
    assert rows(got, cols) == rows(want, cols)


def test_stream_tileset_build_any_order_equals_update(spark, tmp_dir):
    tables = data_dir("sf0.1")
    paths = split_into_files(os.path.join(tables, jobs.DEM_FILES), f"{tmp_dir}/all", 7, reverse=True)
    src, log, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/log", f"{tmp_dir}/ckpt"
    start, live = jobs.tile_table(spark, tables), f"{tmp_dir}/live"
    tileset.replace_tileset(start, live)
    for upto in (3, 7):
        stage(paths, src, upto)
        arriving = stile.raster_stream(spark, src, files_per_trigger=2)
        run(stile.stream_tileset_build(arriving, live, log, ckpt, side=jobs.TABLE_SIDE))
    got = read_tiles(spark, live)
    want = tileset.merge_tiles(start, jobs.dem_files(spark, tables), side=jobs.TABLE_SIDE)
    assert rows(got, schemas.TILE_COLUMNS) == rows(want, schemas.TILE_COLUMNS)


def _drop_last_commit(checkpoint):
    """Forget the last committed batch, as a crash between its write and its commit would."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return last


def test_replayed_batches_change_nothing(spark, tmp_dir):
    tables = data_dir("sf0.1")
    paths = split_into_files(os.path.join(tables, jobs.DEM_FILES), f"{tmp_dir}/all", 4)
    src, log, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/log", f"{tmp_dir}/ckpt"
    stage(paths, src, 4)
    live = f"{tmp_dir}/live"
    tileset.replace_tileset(jobs.tile_table(spark, tables), live)
    arriving = stile.raster_stream(spark, src, files_per_trigger=1)
    run(stile.stream_tileset_build(arriving, live, log, ckpt, side=jobs.TABLE_SIDE))
    before = rows(read_tiles(spark, live), schemas.TILE_COLUMNS)
    _drop_last_commit(ckpt)
    run(stile.stream_tileset_build(arriving, live, log, ckpt, side=jobs.TABLE_SIDE))
    assert rows(read_tiles(spark, live), schemas.TILE_COLUMNS) == before

    lines_src = f"{tmp_dir}/lines"
    stage(split_into_files(os.path.join(tables, jobs.TILE_REQUESTS), f"{tmp_dir}/all_lines", 3), lines_src, 3)
    sink, ckpt2 = f"{tmp_dir}/dedup", f"{tmp_dir}/ckpt2"
    run(sreq.stream_dedupe_request_log(sreq.request_stream(spark, lines_src, files_per_trigger=1), sink, ckpt2))
    _drop_last_commit(ckpt2)
    run(sreq.stream_dedupe_request_log(sreq.request_stream(spark, lines_src, files_per_trigger=1), sink, ckpt2))
    got = read_request_log(spark, sink)
    assert got.count() == got.select("request_id").distinct().count() == (
        jobs.request_lines(spark, tables).select("request_id").distinct().count())


def _tables_of_files(spark, folder):
    """The service's tables, made up for the test, each a folder of Parquet files."""
    at = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)
    paths = ["/api.tiles/7/186/136", "/api.tiles/7/1/1", "/favicon.ico", None]
    lines = [(i, at + timedelta(minutes=i), at + timedelta(minutes=i + 1), "s", paths[i % 4], None) for i in range(12)]
    spark.createDataFrame(lines + lines[:3], schemas.REQUESTS).repartition(3).write.parquet(f"{folder}/{jobs.TILE_REQUESTS}")
    tile = (7, 186, 44, "44,186", "186,44,7", b"image", None, None)
    spark.createDataFrame([tile], schemas.TILES).repartition(1).write.parquet(f"{folder}/{jobs.TILE_STORE}")
    files = [(f"/dem/{name}", name, at, 18, bytes(range(i, i + 18))) for i, name in enumerate(("N44E006.hgt", "S01W001.hgt"))]
    spark.createDataFrame(files, schemas.RASTER_FILES).repartition(2).write.parquet(f"{folder}/{jobs.DEM_FILES}")
    return folder


def test_streams_read_tables_of_several_files(spark, tmp_dir):
    tables = _tables_of_files(spark, f"{tmp_dir}/tables")
    responses = ["request_id", "tile_key", "status", "content_type", "image"]
    got = rows(jobs.stream_tile_responses(spark, tables, b"default"), responses)
    assert len(got) == 15
    assert got == rows(jobs.serve_tile_requests(spark, tables, b"default"), responses)
    deduped = jobs.stream_dedupe_request_log(spark, tables)
    assert sorted(r.request_id for r in deduped.collect()) == list(range(12))
    built = rows(jobs.stream_tileset_build(spark, tables, side=3), ["tile_key", "image"])
    assert [key for key, _ in built] == ["179,89,7", "186,134,7", "186,44,7"]
    assert built == rows(jobs.update_tileset(spark, tables, side=3), ["tile_key", "image"])


def test_live_windows_read_tables_of_several_files(spark, tmp_dir):
    got = jobs.stream_window_outcomes(spark, _tables_of_files(spark, f"{tmp_dir}/tables"))
    counts = got.select(F.minute("window_start"), "status", "requests").collect()
    assert sorted(map(tuple, counts)) == [
        (0, "fallback", 1), (0, "hit", 2), (0, "not_found", 2),
        (5, "fallback", 2), (5, "hit", 1), (5, "not_found", 2),
        (10, "not_found", 2),
    ]


def test_live_windows_never_call_back_into_the_starting_process(spark, tmp_dir, monkeypatch):
    def refuse(gateway):
        raise ConnectionError("Spark cannot reach this process")

    tables = _tables_of_files(spark, f"{tmp_dir}/tables")
    monkeypatch.setattr("pyspark.java_gateway.ensure_callback_server_started", refuse)
    assert jobs.stream_window_outcomes(spark, tables).agg(F.sum("requests")).first()[0] == 12


def test_live_windows_count_lines_up_to_72_hours_late(spark, tmp_dir):
    at = datetime(2026, 3, 29, 1, 2, tzinfo=timezone.utc)
    requested = [[at, at], [at - timedelta(hours=72), at], [at - timedelta(hours=72), None]]
    store = spark.createDataFrame([], schemas.TILES)
    for i, times in enumerate(requested):  # one restart of the stream for each made-up batch of lines
        lines = [(2 * i + j, t, at, "s", "/api.tiles/7/1/1", None) for j, t in enumerate(times)]
        spark.createDataFrame(lines, schemas.REQUESTS).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/log")
        run(sreq.stream_window_outcomes(
            sreq.request_stream(spark, f"{tmp_dir}/log"), store, f"{tmp_dir}/win", f"{tmp_dir}/ckpt"))
    got = sreq.final_window_outcomes(spark, f"{tmp_dir}/win").select(F.unix_seconds("window_start"), "status", "requests")
    start = int(at.timestamp()) - 120
    assert sorted(map(tuple, got.collect())) == [(start - 72 * 3600, "fallback", 2), (start, "fallback", 3)]


def test_live_windows_of_an_empty_log_are_empty(spark, tmp_dir):
    tables = _tables_of_files(spark, f"{tmp_dir}/tables")
    spark.createDataFrame([], schemas.REQUESTS).write.mode("overwrite").parquet(f"{tables}/{jobs.TILE_REQUESTS}")
    assert jobs.stream_window_outcomes(spark, tables).count() == 0
