"""Publications into a table that readers keep open, and ones that fail on the way."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reliefmap import jobs, schemas
from reliefmap.functions import png
from reliefmap.plans import tileset
from reliefmap.sources import published
from reliefmap.sources.published import Publication, PublicationConflict, publish
from reliefmap.sources.tiles import read_tiles
from tests.conftest import data_dir
from tests.test_tileset import START, heights, images, raster, tile, tiles

OLD = {(7, 179, 134): b"A", (7, 180, 90): b"B"}


def test_readers_see_the_table_before_or_after(spark, tmp_dir, monkeypatch):
    publish(tiles(spark, START), tmp_dir, whole=True)
    opened_before = read_tiles(spark, tmp_dir)
    seen = []
    add = published._Lists.add

    def add_after_a_read(self, number, partitions):
        seen.append(images(read_tiles(spark, tmp_dir)))  # all rows are written, the switch is next
        add(self, number, partitions)

    monkeypatch.setattr(published._Lists, "add", add_after_a_read)
    done = publish(tiles(spark, [tile(7, 179, 134, b"C"), tile(9, 1, 1, b"D")]), tmp_dir)
    assert done == Publication(added=1, replaced=1, live_tiles=3)
    assert seen == [OLD] and images(opened_before) == OLD
    assert images(read_tiles(spark, tmp_dir)) == OLD | {(7, 179, 134): b"C", (9, 1, 1): b"D"}


def test_publication_that_fails_at_any_step_changes_nothing(spark, tmp_dir, monkeypatch):
    publish(tiles(spark, START), tmp_dir, whole=True)
    broken = tiles(spark, [tile(7, 1, 1, b"C")]).withColumn("image", F.raise_error(F.lit("no image")).cast("binary"))
    for whole in (False, True):
        with pytest.raises(Exception, match="no image"):
            publish(broken, tmp_dir, whole)
        assert images(read_tiles(spark, tmp_dir)) == OLD

    def stopped(self, number, partitions):
        raise OSError("stopped before the switch")

    with monkeypatch.context() as patch:
        patch.setattr(published._Lists, "add", stopped)
        with pytest.raises(OSError, match="stopped"):
            publish(tiles(spark, [tile(7, 1, 1, b"C")]), tmp_dir)
    assert images(read_tiles(spark, tmp_dir)) == OLD
    assert publish(tiles(spark, [tile(7, 1, 1, b"C")]), tmp_dir).live_tiles == 3


def test_of_two_publications_at_once_one_is_refused(spark, tmp_dir, monkeypatch):
    publish(tiles(spark, START), tmp_dir, whole=True)
    add = published._Lists.add

    def overtaken(self, number, partitions):
        monkeypatch.undo()
        publish(tiles(spark, [tile(7, 5, 5, b"first")]), tmp_dir)
        add(self, number, partitions)

    monkeypatch.setattr(published._Lists, "add", overtaken)
    with pytest.raises(PublicationConflict):
        publish(tiles(spark, [tile(7, 6, 6, b"second")]), tmp_dir)
    assert images(read_tiles(spark, tmp_dir)) == OLD | {(7, 5, 5): b"first"}


def test_only_touched_blocks_are_rewritten(spark, tmp_dir):
    publish(tiles(spark, START), tmp_dir, whole=True)
    files = lambda: set(read_tiles(spark, tmp_dir).inputFiles())
    before = files()
    publish(tiles(spark, [tile(7, 180, 91, b"C")]), tmp_dir)
    assert len(before & files()) == 1 and len(files()) == 2


def test_months_are_published_in_order(spark, tmp_dir):
    at = lambda month, day: dt.datetime(2026, month, day)
    low, high = heights([0] * 4), heights([300] * 4)
    files = raster(spark, [
        ("/1/N44W001.hgt", "N44W001.hgt", at(3, 31), 8, high),
        ("/2/N44W001.hgt", "N44W001.hgt", at(4, 1), 8, low),
        ("/3/n44w001.raw", "n44w001.raw", at(4, 2), 8, high),
        ("/4/N10E010.hgt", "N10E010.hgt", at(3, 1), 8, low),
        ("/5/README.txt", "README.txt", at(5, 1), 0, b""),
    ])
    tileset.replace_tileset(tiles(spark, START), tmp_dir)
    for known in (0, 1):
        got = [tuple(r) for r in tileset.publish_months(spark, files, tmp_dir, side=2).collect()]
        assert got == [(dt.date(2026, 3, 1), 1 - known, 1 + known, 3), (dt.date(2026, 4, 1), 0, 1, 3)]
        live = {k: v if len(v) < 9 else png.decode_rgb(v).tobytes().hex() for k, v in images(read_tiles(spark, tmp_dir)).items()}
        assert live == {(7, 179, 134): "fff5eb", (7, 190, 100): "08306b", (7, 180, 90): b"B"}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_publishing_adds_up(spark, sf):
    tables = data_dir(sf)
    got = jobs.publish_tileset(spark, tables).orderBy("month").collect()
    live = jobs.tile_table(spark, tables).count()
    for row in got:
        live += row.added
        assert row.live_tiles == live
    assert live == jobs.update_tileset(spark, tables).count()
