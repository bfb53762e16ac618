import base64

from reliefmap import schemas
from reliefmap.functions import png
from reliefmap.operators import lookup
from reliefmap.plans import serving

A, B = b"\x89PNG-A", b"\x89PNG-B"
DEFAULT = b"\x89PNG-default"

# Request paths and the key and outcome each must give against tiles A and B.
CASES = [
    ("/api.tiles/7/179/46", "179,134,7", "hit", A),
    ("/api.tiles/7/179/46/", "179,134,7", "hit", A),
    ("/api.tiles/7/179/046", "179,134,7", "hit", A),
    ("/API.TILES/7/179/46", "179,134,7", "hit", A),
    ("/api.tiles/7/180/90", "180,90,7", "hit", B),
    ("/api.tiles/7/179/134", "179,46,7", "fallback", DEFAULT),
    ("/api.tiles/9/179/46", "179,134,9", "fallback", DEFAULT),
    ("/api.tiles/7/0/0", "0,180,7", "fallback", DEFAULT),
    ("/api.tiles/7/0179/46", None, "fallback", DEFAULT),
    ("/api.tiles/07/179/46", None, "fallback", DEFAULT),
    ("/api.tiles/7/179/abc", None, "fallback", DEFAULT),
    ("/api.tiles/7/179/46.0", None, "fallback", DEFAULT),
    ("/api.tiles/7/179/0x2e", None, "fallback", DEFAULT),
    ("/api.tiles/7/179/ 46", None, "fallback", DEFAULT),
    ("/api.tiles/7/179/46\xa0", None, "fallback", DEFAULT),
    ("/api.tiles/7/179/-2147483648", None, "fallback", DEFAULT),
    ("/api.tiles/7/179/-2147483467", "179,2147483647,7", "fallback", DEFAULT),
    ("/api.tiles/7/179/99999999999999999999999", None, "fallback", DEFAULT),
    ("/api.tiles/7/179/-0", "179,180,7", "fallback", DEFAULT),
    ("/api.tiles/7/179", None, "not_found", None),
    ("/api.tiles/7/179/46/1", None, "not_found", None),
    ("/api.tiles/7/179/46?x=1", None, "not_found", None),
    ("/api.tiles/7//46", None, "not_found", None),
    (" /api.tiles/7/179/46", None, "not_found", None),
    ("/api/tiles/7/179/46", None, "not_found", None),
    (None, None, "not_found", None),
]


def setup(spark):
    log = spark.createDataFrame(
        [(i, None, None, None, p, None) for i, (p, _, _, _) in enumerate(CASES)], schemas.REQUESTS
    )
    store = spark.createDataFrame(
        [(7, 179, 134, "179,134", "179,134,7", A, None, None), (7, 180, 90, "180,90", "180,90,7", B, None, None)],
        schemas.TILES,
    )
    return log, store


def test_every_case(spark):
    log, store = setup(spark)
    got = {r["request_id"]: r for r in serving.serve_tile_requests(log, store, DEFAULT).collect()}
    for i, (path, key, status, image) in enumerate(CASES):
        r = got[i]
        assert (r["tile_key"], r["status"]) == (key, status), path
        assert (bytes(r["image"]) if r["image"] is not None else None) == image, path
        assert r["content_type"] == (None if status == "not_found" else "image/png")


def test_repeated_requests_each_answered(spark):
    log, store = setup(spark)
    doubled = log.unionByName(log)
    assert serving.serve_tile_requests(doubled, store, DEFAULT).count() == 2 * len(CASES)


def test_parse_keeps_raw_segments(spark):
    log, _ = setup(spark)
    rows = {r["request_id"]: r for r in lookup.parse_requests(log).collect()}
    assert (rows[2]["z"], rows[2]["x"], rows[2]["y"]) == ("7", "179", "046")
    assert rows[19]["routed"] is False and rows[19]["z"] is None
    assert rows[len(CASES) - 1]["routed"] is False


def test_default_tile_is_band_zero_png():
    rgb = png.decode_rgb(serving.default_tile(4))
    assert rgb.shape == (3, 3, 3) and rgb.reshape(-1, 3)[:, :].tobytes().hex().upper() == "08306B" * 9


def test_decode_payloads(spark):
    text = base64.encodebytes(b"\x89PNG\r\n\x1a\n" * 20)
    store = spark.createDataFrame(
        [(7, 1, 1, "1,1", "1,1,7", bytearray(b"iVBORw0KGgo="), None, None),
         (7, 2, 2, "2,2", "2,2,7", bytearray(text), None, None),
         (7, 3, 3, "3,3", "3,3,7", bytearray(b"not base64!"), None, None)],
        schemas.TILES,
    )
    got = {r["tile_key"]: r["image"] for r in lookup.decode_payloads(store, "base64").collect()}
    assert bytes(got["1,1,7"]) == bytes.fromhex("89504E470D0A1A0A")
    assert bytes(got["2,2,7"]) == b"\x89PNG\r\n\x1a\n" * 20
    assert got["3,3,7"] is None
    raw = {r["tile_key"]: bytes(r["image"]) for r in lookup.decode_payloads(store).collect()}
    assert raw["1,1,7"] == b"iVBORw0KGgo="


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_serving_reads_only_needed_columns(spark):
    from reliefmap import jobs
    from tests.conftest import data_dir

    plan = _plan(jobs.serve_tile_requests(spark, data_dir("sf0.01")))
    log_scans = [p for p in plan.split("ReadSchema: ")[1:] if p.startswith("struct<request_id")]
    assert log_scans and all(p.split("]")[0].startswith("struct<request_id:bigint,request_path:string>") for p in log_scans)


def test_status_lookup_broadcasts_stored_keys(spark):
    from reliefmap import jobs
    from tests.conftest import data_dir

    plan = _plan(jobs.request_outcome_counts(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_salted_fetch_equals_plain_fetch(spark):
    from reliefmap import jobs
    from tests.conftest import data_dir

    tables = data_dir("sf0.01")
    keyed = lookup.with_key(jobs.request_lines(spark, tables).select("request_id", "request_path"))
    store = jobs.tile_table(spark, tables)
    hot = lookup.heavy_keys(keyed)
    assert hot.count() >= 1

    def rows(df):
        return sorted((r["request_id"], r["tile_key"], bytes(r["image"]) if r["image"] else None)
                      for r in df.select("request_id", "tile_key", "image").collect())

    assert rows(lookup.fetch_images(keyed, store, salt_buckets=8)) == rows(lookup.fetch_images(keyed, store, salt_buckets=1))
