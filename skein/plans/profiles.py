"""Jobs over the device profile store dump (``profile_cells``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import profile as PR
from skein.session import scratch_path
from skein.sources import stores
from skein.sources.tables import load

# Profile attributes exposed as columns of the wide view: (family, qualifier, column).
WIDE_COLUMNS = [
    ("info", "gender", "gender"), ("info", "age", "age"), ("info", "city", "city"), ("info", "level", "level"),
    ("stat", "last_login", "last_login"), ("stat", "visits", "visits"), ("stat", "tags", "tags"),
]


def profile_latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Current value of every profile cell, honouring versions and deletes."""
    return PR.latest_values(load(spark, root, "profile_cells"))


def profile_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per device with its current attribute values as columns."""
    return PR.wide_rows(PR.latest_values(load(spark, root, "profile_cells")), WIDE_COLUMNS)


def profile_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many devices hold each current value of each attribute."""
    cur = PR.latest_values(load(spark, root, "profile_cells"))
    return cur.groupBy("family", "qualifier", "value").agg(F.count(F.lit(1)).alias("devices"))


def enrich_hits_with_city(spark: SparkSession, root: str) -> DataFrame:
    """Each hit with its device's current city, or null."""
    hits = load(spark, root, "beacons").select("uuid", "appkey", "gid", "ts")
    return PR.lookup_cell(hits, load(spark, root, "profile_cells"), "gid", "info", "city", "city")


def export_hit_cells(spark: SparkSession, root: str) -> DataFrame:
    """Write each device's hit count to the profile store as a ``stat:hits`` cell; return the cells."""
    cells = (load(spark, root, "beacons").where(F.col("gid").isNotNull()).groupBy("gid")
             .agg(F.count(F.lit(1)).alias("n"))
             .select(F.col("gid").alias("row_key"), F.lit("stat").alias("family"), F.lit("hits").alias("qualifier"),
                     F.col("n").cast("string").alias("value")))
    store = scratch_path(spark, "profile-store")
    stores.put_cells(cells, store)
    return stores.scan_cells(spark, store)


_LATEST = """
SELECT row_key, family, qualifier, value, cell_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY cell_ts DESC, (cell_type = 'Delete') DESC, value DESC) AS r
  FROM profile_cells) WHERE r = 1 AND cell_type <> 'Delete'"""

PROFILE_LATEST_VALUES_SQL = _LATEST

PROFILE_WIDE_SQL = f"""
SELECT row_key, {', '.join(f"max(value) FILTER (WHERE family = '{f}' AND qualifier = '{q}') AS {c}"
                           for f, q, c in WIDE_COLUMNS)}
FROM ({_LATEST}) WHERE {' OR '.join(f"(family = '{f}' AND qualifier = '{q}')" for f, q, _ in WIDE_COLUMNS)}
GROUP BY row_key
"""

PROFILE_VALUE_COUNTS_SQL = f"""
SELECT family, qualifier, value, count(*) AS devices FROM ({_LATEST}) GROUP BY 1, 2, 3
"""

ENRICH_HITS_WITH_CITY_SQL = f"""
SELECT b.uuid, b.appkey, b.gid, b.ts, c.value AS city
FROM beacons b LEFT JOIN (SELECT row_key, value FROM ({_LATEST}) WHERE family = 'info' AND qualifier = 'city') c
ON b.gid = c.row_key
"""

EXPORT_HIT_CELLS_SQL = """
SELECT gid AS row_key, 'stat' AS family, 'hits' AS qualifier, CAST(count(*) AS VARCHAR) AS value
FROM beacons WHERE gid IS NOT NULL GROUP BY gid
"""
