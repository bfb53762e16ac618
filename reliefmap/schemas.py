"""Fixed schemas of the tables the library reads and writes.

Nothing is inferred: every reader passes one of these, so an empty folder or an
empty table still loads with the right columns and types.
"""

from pyspark.sql import types as T

# One row per raster file, as a directory scan returns it.
RASTER_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Spark's binaryFile source: the same columns without the base name.
BINARY_FILES = T.StructType(
    [f for f in RASTER_FILES.fields if f.name != "name"]
)

# One row per stored tile, unique on (zoom, x, y) and on tile_key.
TILES = T.StructType(
    [
        T.StructField("zoom", T.IntegerType()),
        T.StructField("x", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("tile_key", T.StringType()),
        T.StructField("image", T.BinaryType()),
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
    ]
)

TILE_COLUMNS = [f.name for f in TILES.fields]

# One row per logged request line.
REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("request_path", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

REQUEST_COLUMNS = [f.name for f in REQUESTS.fields]
