"""Daily cohort retention over app users.

A user is the pair (app, user id), compared exactly as stored. A user is active on
each UTC date of their events; their cohort (base day) is the earliest such date.

The batch operators first reduce the hits to one row per user holding the sorted
set of active days. ``collect_set`` aggregates partially on the map side, so one
shuffle keyed by the user carries at most one entry per (user, day) per task even
for a device that produces a large share of all hits. The set is bounded by the
number of calendar days in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.time import utc_date, utc_midnight

USER_KEYS = ("appkey", "gid")


def active_user_days(hits: DataFrame, app: str = "appkey", user: str = "gid", ts: str = "ts") -> DataFrame:
    """One row per user: ``appkey, gid, days`` (ascending distinct UTC dates of activity).

    Rows with a null app, user or time are ignored; repeated rows count once.
    """
    return (
        hits.where(F.col(app).isNotNull() & F.col(user).isNotNull() & F.col(ts).isNotNull())
        .select(F.col(app).alias("appkey"), F.col(user).alias("gid"), utc_date(ts).alias("day"))
        .groupBy("appkey", "gid")
        .agg(F.array_sort(F.collect_set("day")).alias("days"))
    )


def new_users(hits: DataFrame, app: str = "appkey", user: str = "gid", ts: str = "ts") -> DataFrame:
    """Every user with the UTC date on which they were first seen: ``appkey, gid, first_day``."""
    return (
        hits.where(F.col(app).isNotNull() & F.col(user).isNotNull() & F.col(ts).isNotNull())
        .groupBy(F.col(app).alias("appkey"), F.col(user).alias("gid"))
        .agg(F.min(utc_date(ts)).alias("first_day"))
    )


def cumulative_users(hits: DataFrame, report_day: str, app: str = "appkey", user: str = "gid",
                     ts: str = "ts") -> DataFrame:
    """All users seen on or before ``report_day`` (``yyyy-MM-dd``), with their first day.

    The cut-off is a plain timestamp comparison, so it is pushed down to the scan.
    """
    next_midnight = utc_midnight(report_day) + F.expr("INTERVAL 1 DAY")
    return new_users(hits.where(F.col(ts) < next_midnight), app, user, ts)


def _cohort_counts(user_days: DataFrame, days: int) -> DataFrame:
    """Users per (appkey, base_day, stat_day) for stat_day 0 to ``days`` days after base_day."""
    return (
        user_days.select("appkey", F.col("days")[0].alias("base_day"), F.explode("days").alias("stat_day"))
        .where(F.datediff("stat_day", "base_day") <= days)
        .groupBy("appkey", "base_day", "stat_day")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def retention_from_user_days(user_days: DataFrame, days: int = 7, include_zero: bool = False) -> DataFrame:
    """Cohort retention from per-user day sets: ``appkey, base_day, stat_day, bc, rc, ratio``.

    ``bc`` is the cohort size, ``rc`` the cohort users active on ``stat_day`` (return on
    that day, not by it). Without ``include_zero`` only days with a returning user are
    reported. With it, every stat day 1 to ``days`` days after the base day on which any
    user of the app is active gets a row, possibly with ``rc = 0``.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    counts = _cohort_counts(user_days, days)
    cohorts = counts.where(F.col("stat_day") == F.col("base_day")).select(
        "appkey", "base_day", F.col("n").alias("bc"))
    returns = counts.where(F.col("stat_day") > F.col("base_day")).select(
        "appkey", "base_day", "stat_day", F.col("n").alias("rc"))
    if include_zero:
        app_days = user_days.select("appkey", F.explode("days").alias("stat_day")).distinct()
        grid = cohorts.select(
            "appkey", "base_day", "bc",
            F.explode(F.sequence(F.date_add("base_day", 1), F.date_add("base_day", days))).alias("stat_day"),
        ).join(app_days, ["appkey", "stat_day"], "left_semi")
        out = grid.join(returns, ["appkey", "base_day", "stat_day"], "left").withColumn(
            "rc", F.coalesce("rc", F.lit(0).cast("long")))
    else:
        out = returns.join(cohorts, ["appkey", "base_day"], "inner")
    return out.select(
        "appkey", "base_day", "stat_day", F.col("bc").cast("long").alias("bc"),
        F.col("rc").cast("long").alias("rc"), (F.col("rc") / F.col("bc")).cast("double").alias("ratio"),
    )


def user_retention(hits: DataFrame, days: int = 7, include_zero: bool = False, app: str = "appkey",
                   user: str = "gid", ts: str = "ts") -> DataFrame:
    """Daily new-user cohort retention per app (see :func:`retention_from_user_days`)."""
    return retention_from_user_days(active_user_days(hits, app, user, ts), days, include_zero)


def daily_user_counts(hits: DataFrame, app: str = "appkey", user: str = "gid", ts: str = "ts") -> DataFrame:
    """Per app and active day: ``active_users``, ``new_users`` and ``total_users`` seen so far."""
    per_day = (
        active_user_days(hits, app, user, ts)
        .select("appkey", F.col("days")[0].alias("first_day"), F.explode("days").alias("day"))
        .groupBy("appkey", "day")
        .agg(F.count(F.lit(1)).alias("active_users"),
             F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("new_users"))
    )
    running = Window.partitionBy("appkey").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "appkey", "day", "active_users", "new_users",
        F.sum("new_users").over(running).cast("long").alias("total_users"),
    )


def update_retention_day(day_hits: DataFrame, day: str, state_path: str, result_path: str,
                         days: int = 7, app: str = "appkey", user: str = "gid") -> None:
    """Advance first-seen state by one daily log folder and upsert that day's retention rows.

    ``day_hits`` holds only the rows filed under ``day``. The state is a Parquet table
    partitioned by ``first_day``; the result store is partitioned by ``stat_day``. Users
    first seen on ``day`` are those active on it and absent from every earlier state
    partition, so the run reads no later partition, and running it again, in any order
    after the first pass, rewrites the same state partition and the same result rows
    (a run owns every result key with its ``stat_day``). A day without rows leaves
    history intact.
    """
    import datetime as dt

    spark = day_hits.sparkSession
    active = (day_hits.where(F.col(app).isNotNull() & F.col(user).isNotNull())
              .select(F.col(app).alias("appkey"), F.col(user).alias("gid")).distinct()).persist()
    try:
        d = dt.date.fromisoformat(day)
        earlier = [p for p in _partitions(spark, state_path) if p < d]
        if earlier:
            prior = spark.read.option("basePath", state_path).parquet(
                *[f"{state_path}/first_day={p.isoformat()}" for p in earlier])
            fresh = active.join(prior.select("appkey", "gid"), ["appkey", "gid"], "left_anti")
        else:
            fresh = active
        fresh.write.mode("overwrite").parquet(f"{state_path}/first_day={day}")
        window = [p for p in earlier if (d - p).days <= days]
        if window:
            cohorts = spark.read.option("basePath", state_path).parquet(
                *[f"{state_path}/first_day={p.isoformat()}" for p in window])
            rows = (cohorts.join(active.withColumn("back", F.lit(1)), ["appkey", "gid"], "left")
                    .groupBy("appkey", "first_day")
                    .agg(F.count(F.lit(1)).alias("bc"), F.count("back").alias("rc"))
                    .where(F.col("rc") > 0)
                    .select("appkey", F.col("first_day").alias("base_day"), "bc", "rc",
                            (F.col("rc") / F.col("bc")).alias("ratio")))
        else:
            rows = spark.createDataFrame([], "appkey string, base_day date, bc bigint, rc bigint, ratio double")
        rows.write.mode("overwrite").parquet(f"{result_path}/stat_day={day}")
    finally:
        active.unpersist()


def _partitions(spark, path: str) -> list:
    """Dates of the ``first_day=`` folders under ``path``."""
    import datetime as dt

    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("first_day="):
            out.append(dt.date.fromisoformat(name.split("=", 1)[1]))
    return sorted(out)


def read_retention_store(spark, result_path: str) -> DataFrame:
    return spark.read.parquet(result_path).select(
        "appkey", "base_day", F.col("stat_day").cast("date").alias("stat_day"), "bc", "rc", "ratio")
