"""Connected regions of covered grid cells.

Cells touch when they differ by one degree in latitude at equal longitude, or by
one degree in longitude at equal latitude, with longitude 179 touching -180.
Regions are found with the alternating large-star / small-star algorithm
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014):
every round is a few joins and aggregations over an edge list, the number of
rounds grows with the logarithm of the region size, and lineage is cut with a
reliable ``checkpoint()`` after each round.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefmap.functions import grid
from reliefmap.operators import deliveries

MAX_ROUNDS = 64


def cell_id(lat, lng):
    """Grid-cell number ordered by latitude, then longitude."""
    return ((lat - F.lit(grid.LAT_MIN)) * F.lit(grid.GRID_COLUMNS) + (lng - F.lit(grid.LNG_MIN))).cast("int")


def touching_edges(cells: DataFrame) -> DataFrame:
    """``u, v`` for each touching pair of covered cells, ``v < u``."""
    ids = cells.select(cell_id(F.col("lat"), F.col("lng")).alias("id"), "lat", "lng")
    east_lng = F.when(F.col("lng") == grid.LNG_MAX, F.lit(grid.LNG_MIN)).otherwise(F.col("lng") + 1)
    north = ids.where(F.col("lat") < grid.LAT_MAX).select(
        F.col("id").alias("a"), cell_id(F.col("lat") + 1, F.col("lng")).alias("b")
    )
    east = ids.select(F.col("id").alias("a"), cell_id(F.col("lat"), east_lng).alias("b"))
    cand = north.unionByName(east).where(F.col("a") != F.col("b"))
    present = ids.select(F.col("id").alias("b"))
    pairs = cand.join(present, "b", "left_semi")
    return pairs.select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    sym = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = sym.groupBy("u").agg(F.min("v").alias("mn")).select(
        "u", F.least(F.col("u"), F.col("mn")).alias("m")
    )
    out = sym.join(low, "u").where(F.col("v") > F.col("u"))
    return out.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(
        F.col("u") != F.col("v")
    )
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    members = down.join(low, "u").select(F.col("v").alias("a"), "m")
    centres = low.select(F.col("u").alias("a"), "m")
    out = members.unionByName(centres).where(F.col("a") != F.col("m"))
    return out.select(F.col("a").alias("u"), F.col("m").alias("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node has at most one edge to a centre and no centre has one.

    Then each component is a star around its least node and the labels are final.
    """
    leaves = edges.groupBy("u").agg(F.count(F.lit(1)).alias("k"))
    split_leaf = leaves.where(F.col("k") > 1).select("u")
    centre_is_leaf = edges.select(F.col("v").alias("u")).join(leaves.select("u"), "u", "left_semi")
    return split_leaf.unionByName(centre_is_leaf).isEmpty()


def connect(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``u, label``: the least node of each component, for every other node of an edge list ``u > v``."""
    edges = edges.checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(edges):
            return edges.groupBy("u").agg(F.min("v").alias("label"))
        edges = _small_star(_large_star(edges)).checkpoint()
    raise RuntimeError("connected components did not converge")


def component_labels(cells: DataFrame) -> DataFrame:
    """``lat, lng, label``: each cell's region, labelled by its least cell number."""
    ids = cells.select("lat", "lng", cell_id(F.col("lat"), F.col("lng")).alias("id"))
    centre = connect(touching_edges(cells))
    return ids.join(centre, ids["id"] == centre["u"], "left").select(
        "lat", "lng", F.coalesce(F.col("label"), F.col("id")).alias("label")
    )


def coverage_regions(files: DataFrame) -> DataFrame:
    """Per covered cell: its region's least cell (by lat, then lng) and the region's size."""
    labels = component_labels(deliveries.covered_cells(files).checkpoint())
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("region_cells"))
    return labels.join(sizes, "label").select(
        "lat",
        "lng",
        (F.floor(F.col("label") / grid.GRID_COLUMNS) + grid.LAT_MIN).cast("int").alias("region_lat"),
        (F.col("label") % grid.GRID_COLUMNS + grid.LNG_MIN).cast("int").alias("region_lng"),
        "region_cells",
    )


# DuckDB reference SQL over dem_files: regions by recursive reachability.
COVERAGE_REGIONS_SQL = f"""WITH RECURSIVE {grid.LOCATED_FILES_SQL},
cells AS (SELECT DISTINCT lat, lng, (lat + 90) * 360 + (lng + 180) AS id FROM located_files WHERE lat IS NOT NULL),
links AS (
  SELECT a.id AS a, b.id AS b FROM cells a JOIN cells b
    ON (b.lat = a.lat + 1 AND b.lng = a.lng)
    OR (b.lat = a.lat AND b.lng = CASE WHEN a.lng = 179 THEN -180 ELSE a.lng + 1 END)),
edges AS (SELECT a, b FROM links WHERE a <> b UNION SELECT b, a FROM links WHERE a <> b),
reach(id, label) AS (
  SELECT id, id FROM cells
  UNION
  SELECT e.b, r.label FROM reach r JOIN edges e ON e.a = r.id),
labels AS (SELECT id, min(label) AS label FROM reach GROUP BY id),
sizes AS (SELECT label, count(*) AS region_cells FROM labels GROUP BY label)
SELECT c.lat, c.lng, CAST(l.label // 360 - 90 AS INTEGER) AS region_lat,
       CAST(l.label % 360 - 180 AS INTEGER) AS region_lng, CAST(s.region_cells AS BIGINT) AS region_cells
FROM cells c JOIN labels l ON l.id = c.id JOIN sizes s ON s.label = l.label
"""
