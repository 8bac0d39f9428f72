"""Retention jobs over the tracker hits (``beacons``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import retention as R
from skein.session import scratch_path
from skein.sources.tables import load

RETENTION_DAYS = 7
REPORT_DAY = "2026-04-15"


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Cohort size, users returning on each of the seven days after the cohort day, and ratio."""
    return R.user_retention(load(spark, root, "beacons"), days=RETENTION_DAYS)


def retention_with_empty_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Retention that also reports app-active days on which no cohort user returned."""
    return R.user_retention(load(spark, root, "beacons"), days=RETENTION_DAYS, include_zero=True)


def new_users(spark: SparkSession, root: str) -> DataFrame:
    """Every app user with the UTC date on which they were first seen."""
    return R.new_users(load(spark, root, "beacons"))


def cumulative_users(spark: SparkSession, root: str) -> DataFrame:
    """All app users seen on or before the report day."""
    return R.cumulative_users(load(spark, root, "beacons"), REPORT_DAY)


def daily_user_counts(spark: SparkSession, root: str) -> DataFrame:
    """Active, new and cumulative users per app and day."""
    return R.daily_user_counts(load(spark, root, "beacons"))


def retention_daily_update(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily first-seen update for every log folder in ascending order; return the result store.

    The users of all hits are first filed in one folder for each ``log_day``, and each run reads
    only its own. The state and result stores live in the shared checkpoint folder.
    """
    base = scratch_path(spark, "retention-daily")
    hits = load(spark, root, "beacons").where(F.col("log_day").isNotNull()).select("log_day", "appkey", "gid")
    hits.write.partitionBy("log_day").parquet(f"{base}/hits")
    filed = spark.read.schema(hits.schema).parquet(f"{base}/hits")
    for day in sorted(r.log_day for r in filed.select("log_day").distinct().collect()):
        R.update_retention_day(filed.where(F.col("log_day") == day), day.isoformat(), f"{base}/state", f"{base}/results", RETENTION_DAYS)
    return R.read_retention_store(spark, f"{base}/results")


_ACTIVE = """
  SELECT DISTINCT appkey, gid, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS d
  FROM beacons WHERE appkey IS NOT NULL AND gid IS NOT NULL AND ts IS NOT NULL"""

USER_RETENTION_SQL = f"""
WITH a AS ({_ACTIVE}),
f AS (SELECT appkey, gid, min(d) AS base_day FROM a GROUP BY appkey, gid),
b AS (SELECT appkey, base_day, count(*) AS bc FROM f GROUP BY appkey, base_day)
SELECT a.appkey, f.base_day, a.d AS stat_day, b.bc, count(*) AS rc, count(*)::DOUBLE / b.bc AS ratio
FROM a JOIN f USING (appkey, gid) JOIN b ON b.appkey = a.appkey AND b.base_day = f.base_day
WHERE datediff('day', f.base_day, a.d) BETWEEN 1 AND {RETENTION_DAYS}
GROUP BY a.appkey, f.base_day, a.d, b.bc
"""

RETENTION_WITH_EMPTY_COHORTS_SQL = f"""
WITH a AS ({_ACTIVE}),
f AS (SELECT appkey, gid, min(d) AS base_day FROM a GROUP BY appkey, gid),
b AS (SELECT appkey, base_day, count(*) AS bc FROM f GROUP BY appkey, base_day),
ad AS (SELECT DISTINCT appkey, d FROM a),
r AS (SELECT a.appkey, f.base_day, a.d AS stat_day, count(*) AS rc
      FROM a JOIN f USING (appkey, gid) GROUP BY ALL)
SELECT b.appkey, b.base_day, ad.d AS stat_day, b.bc, coalesce(r.rc, 0) AS rc,
       coalesce(r.rc, 0)::DOUBLE / b.bc AS ratio
FROM b JOIN ad ON ad.appkey = b.appkey AND datediff('day', b.base_day, ad.d) BETWEEN 1 AND {RETENTION_DAYS}
LEFT JOIN r ON r.appkey = b.appkey AND r.base_day = b.base_day AND r.stat_day = ad.d
"""

NEW_USERS_SQL = f"""
SELECT appkey, gid, min(d) AS first_day FROM ({_ACTIVE}) GROUP BY appkey, gid
"""

CUMULATIVE_USERS_SQL = f"""
SELECT appkey, gid, min(d) AS first_day FROM ({_ACTIVE}) WHERE d <= DATE '{REPORT_DAY}' GROUP BY appkey, gid
"""

DAILY_USER_COUNTS_SQL = f"""
WITH a AS ({_ACTIVE}),
f AS (SELECT appkey, gid, min(d) AS first_day FROM a GROUP BY appkey, gid),
act AS (SELECT appkey, d, count(*) AS active_users FROM a GROUP BY appkey, d),
nw AS (SELECT appkey, first_day AS d, count(*) AS n FROM f GROUP BY appkey, first_day)
SELECT act.appkey, act.d AS day, act.active_users, coalesce(nw.n, 0) AS new_users,
       (SELECT count(*) FROM f WHERE f.appkey = act.appkey AND f.first_day <= act.d) AS total_users
FROM act LEFT JOIN nw ON nw.appkey = act.appkey AND nw.d = act.d
"""

RETENTION_DAILY_UPDATE_SQL = f"""
WITH a AS (SELECT DISTINCT appkey, gid, log_day AS d FROM beacons
           WHERE appkey IS NOT NULL AND gid IS NOT NULL AND log_day IS NOT NULL),
f AS (SELECT appkey, gid, min(d) AS base_day FROM a GROUP BY appkey, gid),
b AS (SELECT appkey, base_day, count(*) AS bc FROM f GROUP BY appkey, base_day)
SELECT a.appkey, f.base_day, a.d AS stat_day, b.bc, count(*) AS rc, count(*)::DOUBLE / b.bc AS ratio
FROM a JOIN f USING (appkey, gid) JOIN b ON b.appkey = a.appkey AND b.base_day = f.base_day
WHERE datediff('day', f.base_day, a.d) BETWEEN 1 AND {RETENTION_DAYS}
GROUP BY a.appkey, f.base_day, a.d, b.bc
"""
