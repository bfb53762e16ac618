import datetime as dt

import pytest
from reliefmap import schemas
from reliefmap.operators import locate
from reliefmap.sources.rasters import read_raster_table

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

NAMES = [
    ("N44W001.hgt", 44, -1, 179, 134),
    ("N00E000.hgt", 0, 0, 180, 90),
    ("S00W000.hgt", 0, 0, 180, 90),
    ("s32e131.HGT", -32, 131, 311, 58),
    ("S90W180.hgt", -90, -180, 0, 0),
    ("N89E179.hgt", 89, 179, 359, 179),
    ("N44E006.raw", 44, 6, 186, 134),
    ("N44E006.SRTMGL3.hgt", 44, 6, 186, 134),
]
BAD = ["README.txt", "N44E0", "X44Y006.hgt", "N90E000.hgt", "N00E180.hgt", "N7E012.hgt", ""]


def files(spark, names):
    rows = [(f"/data/d/{i}/{n}", n, T0, 0, b"") for i, n in enumerate(names)]
    return spark.createDataFrame(rows, schemas.RASTER_FILES)


def test_located_names(spark):
    got = {
        r["name"]: (r["lat"], r["lng"], r["geo_key"])
        for r in locate.georeference(files(spark, [n[0] for n in NAMES])).collect()
    }
    for name, lat, lng, _, _ in NAMES:
        assert got[name] == (lat, lng, f"{lat},{lng}")


def test_unlocatable_names_are_null(spark):
    rows = locate.georeference(files(spark, BAD)).collect()
    assert all(r["lat"] is None and r["lng"] is None and r["geo_key"] is None for r in rows)


def test_address_and_keys(spark):
    df = locate.address_located(files(spark, [n[0] for n in NAMES] + BAD))
    got = {(r["lat"], r["lng"], r["x"], r["y"], r["zoom"]) for r in df.collect()}
    assert got == {(lat, lng, x, y, 7) for _, lat, lng, x, y in NAMES}
    assert df.count() == len(NAMES)


def test_validate_fails_and_names_a_path(spark):
    with pytest.raises(locate.UnlocatableRasterError, match="README.txt|N44E0|X44Y006"):
        locate.validate_names(files(spark, ["N44W001.hgt", "README.txt"])).collect()


def test_validate_passes_clean_names(spark):
    assert locate.validate_names(files(spark, ["N44W001.hgt", "s32e131.HGT"])).count() == 2


def test_drop_keeps_every_located_row(spark):
    df = locate.drop_unlocatable(files(spark, ["N44W001.hgt", "n44w001.raw", "README.txt"]))
    assert df.count() == 2
    assert set(df.columns) == {"path", "name", "modificationTime", "length", "lat", "lng"}


def test_latest_per_cell_breaks_time_ties_by_path(spark):
    rows = [
        ("/a/N44W001.hgt", "N44W001.hgt", T0, 0, b""),
        ("/b/N44W001.hgt", "N44W001.hgt", T0, 0, b""),
        ("/c/n44w001.raw", "n44w001.raw", T0 - dt.timedelta(days=1), 0, b""),
        ("/z/S00E000.hgt", "S00E000.hgt", T0, 0, b""),
        ("/y/N00E000.hgt", "N00E000.hgt", T0 + dt.timedelta(seconds=1), 0, b""),
    ]
    df = spark.createDataFrame(rows, schemas.RASTER_FILES)
    got = {(r["lat"], r["lng"]): (r["path"], r["candidates"]) for r in locate.latest_per_cell(df).collect()}
    assert got == {(44, -1): ("/b/N44W001.hgt", 3), (0, 0): ("/y/N00E000.hgt", 2)}


def read_schemas(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [part.split("]")[0] for part in plan.split("ReadSchema: ")[1:]]


def test_winner_selection_reads_no_content(spark, tmp_dir):
    rows = [("/a/N44W001.hgt", "N44W001.hgt", T0, 4, b"\x00\x01\x00\x02")]
    spark.createDataFrame(rows, schemas.RASTER_FILES).write.parquet(f"{tmp_dir}/files")
    df = read_raster_table(spark, f"{tmp_dir}/files")
    scans = read_schemas(locate.latest_per_cell(df))
    assert scans and all("content" not in s for s in scans)
    assert all("content" not in s for s in read_schemas(locate.check_rasters(df, "drop").select("path", "lat")))


def test_quarantine_reasons_in_order(spark):
    from reliefmap.operators import deliveries

    full = 2 * 3 * 3
    rows = [
        ("/q/README.txt", "README.txt", T0, 0, b""),
        ("/q/N01E001.hgt", "N01E001.hgt", T0, 0, b""),
        ("/q/N01E002.hgt", "N01E002.hgt", T0, 4, b"\x00" * 4),
        ("/q/N01E003.hgt", "N01E003.hgt", T0, full + 2, b"\x00" * (full + 2)),
        ("/q/N01E004.hgt", "N01E004.hgt", T0, full, b"\x00" * full),
    ]
    got = {r["path"]: r["reason"] for r in deliveries.quarantine_raster_files(spark.createDataFrame(rows, schemas.RASTER_FILES), 3).collect()}
    assert got == {"/q/README.txt": "unlocatable", "/q/N01E001.hgt": "empty", "/q/N01E002.hgt": "short", "/q/N01E003.hgt": "long"}


def test_scan_table_glob(spark, tmp_dir):
    from reliefmap.sources.rasters import scan_rasters

    names = ["N44W001.hgt", "N44W001.HGT", "N44W001.raw", "S01E002.hgt"]
    spark.createDataFrame([(f"/d/{n}", n, T0, 0, b"") for n in names], schemas.RASTER_FILES).write.parquet(f"{tmp_dir}/t")
    got = sorted(r["name"] for r in scan_rasters(spark, f"{tmp_dir}/t", "*.hgt").collect())
    assert got == ["N44W001.hgt", "S01E002.hgt"]
    assert scan_rasters(spark, f"{tmp_dir}/t").count() == 4
    assert sorted(r["name"] for r in scan_rasters(spark, f"{tmp_dir}/t", "N44W001.???").collect()) == sorted(names[:3])
