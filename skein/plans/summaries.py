"""Reports over spans of days from small daily summaries, which are stored once and merged for any span."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions import quantiles as Q
from skein.functions.time import utc_date
from skein.operators.partitions import fold_by_key, merge_by_key
from skein.session import scratch_path
from skein.sources.tables import load
from skein.streaming.transforms import parse_hits

WEEK, MONTH = 7, 30


def _spread(summaries: DataFrame, days: int) -> DataFrame:
    """Each day's summary under every day whose span it is in."""
    return summaries.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))


def daily_delays(hits: DataFrame) -> DataFrame:
    """One mergeable summary of delivery delays per app and day of arrival: (appkey, day, state)."""
    delays = hits.select("appkey", utc_date("recv_ts").alias("day"), ((F.unix_micros("recv_ts") - F.unix_micros("event_ts")) / 1e6).alias("delay"))
    return fold_by_key(delays, ["appkey", "day"], lambda rows: Q.summarize(rows["delay"].to_numpy()), Q.merge)


def delivery_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th percentile of the seconds from event to arrival, per app over the seven days up to each day.

    Only days on which the app sent something have a row. The percentiles are within 1 % of the records' places.
    """
    hits = parse_hits(load(spark, root, "messages").where("topic = 'user_action'")).where("accepted")
    in_calendar = F.unix_micros("event_ts").between(-62_135_596_800_000_000, 253_402_300_799_999_999)
    path = scratch_path(spark, "daily-delays")
    daily_delays(hits.where(in_calendar)).write.parquet(path)
    daily = spark.read.parquet(path)

    @F.pandas_udf("hits long, p50 double, p95 double")
    def read(states: pd.Series) -> pd.DataFrame:
        rows = [(Q.size(s), Q.quantile(s, 0.5), Q.quantile(s, 0.95)) for s in states]
        return pd.DataFrame(rows, columns=["hits", "p50", "p95"])

    spans = _spread(daily, WEEK).join(daily.select("appkey", "day"), ["appkey", "day"], "left_semi")
    return merge_by_key(spans, ["appkey", "day"], Q.merge).select("appkey", "day", read("state").alias("r")).select("appkey", "day", "r.*")


def rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Users of each app over the 7 and 30 days up to each day on which it has any, from one sketch per app and day.

    Counts are estimates within a few percent; a user active on several days counts once.
    """
    hits = load(spark, root, "beacons").where("appkey is not null and gid is not null and ts is not null")
    path = scratch_path(spark, "daily-users")
    hits.groupBy("appkey", utc_date("ts").alias("day")).agg(F.hll_sketch_agg("gid", F.lit(12)).alias("users")).write.parquet(path)
    daily = spark.read.parquet(path)
    days = F.unix_date("day")

    def users(span: int):
        return F.hll_sketch_estimate(F.hll_union_agg("users").over(Window.partitionBy("appkey").orderBy(days).rangeBetween(1 - span, 0)))

    return daily.select("appkey", "day", users(WEEK).alias("week_users"), users(MONTH).alias("month_users"))
