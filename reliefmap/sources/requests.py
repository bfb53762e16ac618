"""Request logs: one row per logged request line."""

from pyspark.sql import DataFrame, SparkSession

from reliefmap import schemas


def read_request_log(spark: SparkSession, path: str) -> DataFrame:
    """The request log at ``path`` (Parquet) with the fixed request schema."""
    return spark.read.schema(schemas.REQUESTS).parquet(path)
