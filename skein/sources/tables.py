"""Loading the platform's tables.

Every table is one Parquet dataset named ``<root>/<name>.parquet``. Reading goes
through ``spark.read.parquet`` so filters and column selections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "beacons", "messages", "products", "ratings", "members", "follows",
    "profile_cells", "census_lines", "news", "lexicon",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of the dataset under ``root``."""
    return spark.read.parquet(table_path(root, name))
