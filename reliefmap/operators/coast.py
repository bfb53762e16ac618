"""Finding which low pixels the sea reaches, across raster borders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefmap.functions import grid
from reliefmap.functions.coast import border_parts
from reliefmap.functions.raster import DEFAULT_SIDE
from reliefmap.operators import locate
from reliefmap.operators.regions import connect

SEA = 0  # the node that stands for every cell without a raster
_PART_BITS = 32


def _node(lat: Column, lng: Column, part: Column) -> Column:
    """Number of a part of low pixels over all cells, above ``SEA``; null outside any part."""
    cell = (lat - grid.LAT_MIN) * grid.GRID_COLUMNS + (lng - grid.LNG_MIN) + 1
    return F.when(part > 0, F.shiftleft(cell.cast("long"), _PART_BITS) + part)


def _contacts(borders: DataFrame) -> DataFrame:
    """``u, v``: parts of neighbouring cells that touch, and parts that touch a cell without a raster.

    A border belongs to the cell west or south of it. The grid closes at longitude 180 and ends
    at the poles.
    """
    lat, lng = F.col("lat"), F.col("lng")
    west_of = F.when(lng == grid.LNG_MIN, F.lit(grid.LNG_MAX)).otherwise(lng - 1)
    nodes = lambda i: F.transform(F.col("parts")[i], lambda part: _node(lat, lng, part))
    none = F.lit(None).cast("array<bigint>")

    def border(south, west, east_side, near, far):
        return F.struct(
            south.alias("south"), west.alias("west"), F.lit(east_side).alias("east_side"), near.alias("near"), far.alias("far")
        )

    sides = F.array(
        border(lat, lng, False, nodes(0), none),
        border(lat - 1, lng, False, none, nodes(1)),
        border(lat, west_of, True, none, nodes(2)),
        border(lat, lng, True, nodes(3), none),
    )
    met = (
        borders.select(F.inline(sides))
        .where(F.col("east_side") | F.col("south").between(grid.LAT_MIN, grid.LAT_MAX - 1))
        .groupBy("south", "west", "east_side")
        .agg(F.first("near", ignorenulls=True).alias("near"), F.first("far", ignorenulls=True).alias("far"))
    )
    open_sea = F.transform(F.coalesce("near", "far"), lambda _: F.lit(SEA).cast("long"))
    pairs = F.arrays_zip(F.coalesce("near", open_sea).alias("a"), F.coalesce("far", open_sea).alias("b"))
    touching = met.select(F.inline(F.array_distinct(pairs))).where("a is not null and b is not null")
    return touching.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()


def sea_parts(files: DataFrame, side: int = DEFAULT_SIDE) -> DataFrame:
    """``lat, lng, sea_parts``: the parts of low pixels that the sea reaches, for cells with any.

    Each winner is labelled on its own. Only the labels along its borders are compared with
    those of its neighbours, and connected components over them tell which parts join up with a
    cell that has no raster. The session needs a checkpoint folder.
    """
    winners = locate.winning_files(files.select("path", "name", "modificationTime", "content"))
    borders = winners.select("lat", "lng", border_parts(F.col("content"), side).alias("parts"))
    reached = connect(_contacts(borders)).where(F.col("label") == SEA)
    cell = F.shiftright("u", _PART_BITS) - 1
    part = F.col("u").bitwiseAND(F.lit((1 << _PART_BITS) - 1)).cast("int")
    # A cell has fewer parts along its borders than border pixels.
    return reached.groupBy(
        (F.floor(cell / grid.GRID_COLUMNS) + grid.LAT_MIN).cast("int").alias("lat"),
        (cell % grid.GRID_COLUMNS + grid.LNG_MIN).cast("int").alias("lng"),
    ).agg(F.collect_list(part).alias("sea_parts"))
