"""Reports over tracker hits (``beacons``): counts, quality tallies, top items, baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.catalog import register_masking
from skein.functions.time import day_label, hour_label, utc_date
from skein.operators import relational as O
from skein.session import scratch_path
from skein.sources import files
from skein.sources.tables import load

# Platform terms looked for in user agents, in priority order.
AGENT_FAMILIES = ["iPhone", "Android", "Macintosh", "Windows", "Linux"]
# Markers of crawlers and SDK clients in user agents.
CRAWLER_MARKERS = ["compatible", "sdk/", "bot"]
SPAN_START = "2026-03-01"
SPAN_END = "2026-05-01"
TOP_ITEMS = 50
BASKET_MIN_SUPPORT = 0.2
MASKED_HITS = """
SELECT appkey, mask_id(gid, :secret) AS device, mask_id(uid, :secret) AS login, mask_id(sid, :secret) AS session, method, ts,
       item_id, terminal, mask_network(ip) AS network, page_of(ref_page) AS page
FROM beacons"""


def action_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hits per client site and method; the counts are also written as JSON lines and quoted CSV."""
    counts = O.group_count(load(spark, root, "beacons"), ["cid", "method"], "hits")
    out = scratch_path(spark, "action_counts")
    counts.write.parquet(f"{out}/table")
    saved = spark.read.parquet(f"{out}/table")
    files.write_json(saved, f"{out}/json")
    files.write_csv(saved, f"{out}/csv")
    return saved


def agent_family_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hits by the first platform term their user agent contains, else ``other``."""
    hits = load(spark, root, "beacons")
    return hits.groupBy(O.first_match("user_agent", AGENT_FAMILIES).alias("family")).agg(
        F.count(F.lit(1)).alias("hits"))


def crawler_hits_by_app(spark: SparkSession, root: str) -> DataFrame:
    """Per app, hits and distinct devices whose user agent carries a crawler or SDK marker."""
    hits = O.filter_contains_any(load(spark, root, "beacons"), "user_agent", CRAWLER_MARKERS)
    return hits.groupBy("appkey").agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("gid").alias("devices"))


def busiest_app_per_day(spark: SparkSession, root: str) -> DataFrame:
    """For each UTC day, the app with the most hits (ties to the smallest app key)."""
    hits = load(spark, root, "beacons").where(F.col("ts").isNotNull() & F.col("appkey").isNotNull())
    per_app = hits.groupBy(utc_date("ts").alias("day"), "appkey").agg(F.count(F.lit(1)).alias("hits"))
    return O.arg_max(per_app, ["day"], "appkey", "hits")


def distinct_hits(spark: SparkSession, root: str) -> DataFrame:
    """Tracker hits with exact repeats removed (all columns equal, nulls equal)."""
    return O.distinct_rows(load(spark, root, "beacons"))


def hit_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row of quality tallies: totals, distinct rows, missing keys, late and early filings, out-of-span times.

    The hits are first grouped by all columns with their multiplicity, so one shuffle
    (with map-side combining of repeats) yields both the distinct count and, weighted
    by multiplicity, every other tally.
    """
    hits = load(spark, root, "beacons")
    groups = hits.groupBy(*hits.columns).agg(F.count(F.lit(1)).alias("n"))
    d = utc_date("ts")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    start = F.lit(f"{SPAN_START} 00:00:00").cast("timestamp")
    end = F.lit(f"{SPAN_END} 00:00:00").cast("timestamp")
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"),
        F.count(F.lit(1)).alias("distinct_rows"),
        weighted(F.col("appkey").isNull() | F.col("gid").isNull()).alias("null_user"),
        weighted(F.col("ts").isNull()).alias("null_ts"),
        weighted(F.col("ts").isNotNull() & (F.col("log_day") > d)).alias("late"),
        weighted(F.col("ts").isNotNull() & (F.col("log_day") < d)).alias("early"),
        weighted((F.col("ts") < start) | (F.col("ts") >= end)).alias("out_of_span"),
    )


def hourly_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits and distinct devices per app, UTC day and two-digit hour."""
    hits = load(spark, root, "beacons").where(F.col("ts").isNotNull())
    return hits.groupBy("appkey", day_label("ts").alias("day"), hour_label("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("gid").alias("devices"))


def order_terminal_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per app, a map from terminal type to its number of order hits."""
    hits = load(spark, root, "beacons")
    return O.histogram_map(hits, ["appkey"], "terminal",
                           (F.col("method") == "Order") & F.col("terminal").isNotNull(), "terminal_counts")


def top_items_per_app(spark: SparkSession, root: str) -> DataFrame:
    """For each app, the 50 most viewed products (ties by product id)."""
    views = (load(spark, root, "beacons")
             .where((F.col("method") == "ItemView") & F.col("appkey").isNotNull() & F.col("item_id").isNotNull())
             .groupBy("appkey", "item_id").agg(F.count(F.lit(1)).alias("views")))
    top = O.top_k_per_group(views, ["appkey"], [F.desc("views"), F.asc("item_id")], TOP_ITEMS, "position")
    return top.select("appkey", F.col("position").cast("int"), "item_id", "views")


def session_baskets(hits: DataFrame) -> DataFrame:
    """One basket per session: the distinct products put in the cart or ordered."""
    return (hits.where(F.col("method").isin("AddCart", "Order") & F.col("sid").isNotNull()
                       & F.col("item_id").isNotNull())
            .groupBy("sid").agg(F.collect_set("item_id").alias("items")))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Sets of products found together in at least 20% of session baskets."""
    from skein.operators.itemsets import frequent_itemsets as mine

    return mine(session_baskets(load(spark, root, "beacons")), BASKET_MIN_SUPPORT)


def masked_hits(spark: SparkSession, root: str, secret: str = "k7-demo") -> DataFrame:
    """Hits for outside analysts: device, login and session as digests, the network without its last group, the page without query.

    Equal identifiers stay equal, so visits can still be counted.
    """
    register_masking(spark)
    return O.run_sql(spark, MASKED_HITS, {"secret": secret}, beacons=load(spark, root, "beacons"))


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per app and day of their first hit, and how many of them viewed a product, then filled the cart, then ordered."""
    hits = load(spark, root, "beacons").where("appkey is not null and ts is not null").select("appkey", "sid", "method", "ts")
    key = ["appkey", "sid"]
    steps = hits.groupBy(*key).agg(F.min("ts").alias("start"), F.min(F.when(F.col("method") == "ItemView", F.col("ts"))).alias("viewed"))
    before = steps.select(*key, F.col("viewed").alias("after"))
    for method, name in (("AddCart", "carted"), ("Order", "ordered")):
        reached = hits.where(F.col("method") == method).join(before, key).where("ts >= after").groupBy(*key).agg(F.min("ts").alias(name))
        steps = steps.join(reached, key, "left")
        before = reached.withColumnRenamed(name, "after")
    return steps.groupBy("appkey", utc_date("start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), *[F.count(c).alias(c) for c in ("viewed", "carted", "ordered")])


ACTION_COUNTS_SQL = "SELECT cid, method, count(*) AS hits FROM beacons GROUP BY cid, method"

AGENT_FAMILY_COUNTS_SQL = f"""
SELECT CASE {' '.join(f"WHEN contains(user_agent, '{t}') THEN '{t}'" for t in AGENT_FAMILIES)} ELSE 'other' END
       AS family, count(*) AS hits
FROM beacons GROUP BY 1
"""

CRAWLER_HITS_BY_APP_SQL = f"""
SELECT appkey, count(*) AS hits, count(DISTINCT gid) AS devices FROM beacons
WHERE {' OR '.join(f"contains(user_agent, '{t}')" for t in CRAWLER_MARKERS)}
GROUP BY appkey
"""

BUSIEST_APP_PER_DAY_SQL = """
WITH c AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, appkey, count(*) AS hits
           FROM beacons WHERE ts IS NOT NULL AND appkey IS NOT NULL GROUP BY 1, 2)
SELECT day, appkey, hits FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY hits DESC, appkey ASC) AS r FROM c) WHERE r = 1
"""

DISTINCT_HITS_SQL = "SELECT DISTINCT * FROM beacons"

HIT_QUALITY_COUNTS_SQL = f"""
SELECT count(*) AS total,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM beacons)) AS distinct_rows,
       count(*) FILTER (WHERE appkey IS NULL OR gid IS NULL) AS null_user,
       count(*) FILTER (WHERE ts IS NULL) AS null_ts,
       count(*) FILTER (WHERE ts IS NOT NULL AND log_day > CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS late,
       count(*) FILTER (WHERE ts IS NOT NULL AND log_day < CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS early,
       count(*) FILTER (WHERE ts < TIMESTAMPTZ '{SPAN_START} 00:00:00+00'
                           OR ts >= TIMESTAMPTZ '{SPAN_END} 00:00:00+00') AS out_of_span
FROM beacons
"""

HOURLY_HITS_SQL = """
SELECT appkey, strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, strftime(ts AT TIME ZONE 'UTC', '%H') AS hour,
       count(*) AS hits, count(DISTINCT gid) AS devices
FROM beacons WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

ORDER_TERMINAL_HISTOGRAM_SQL = """
SELECT appkey, map_from_entries(list(struct_pack(k := terminal, v := n))) AS terminal_counts
FROM (SELECT appkey, terminal, count(*) AS n FROM beacons
      WHERE method = 'Order' AND terminal IS NOT NULL GROUP BY 1, 2)
GROUP BY appkey
"""

TOP_ITEMS_PER_APP_SQL = f"""
SELECT appkey, position, item_id, views FROM (
  SELECT appkey, item_id, views,
         CAST(row_number() OVER (PARTITION BY appkey ORDER BY views DESC, item_id) AS INTEGER) AS position
  FROM (SELECT appkey, item_id, count(*) AS views FROM beacons
        WHERE method = 'ItemView' AND appkey IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2))
WHERE position <= {TOP_ITEMS}
"""


SURVIVAL_QUANTILES = (0.3, 0.6)
# Shortest duration given to a device that orders at its first hit, in days (one second).
MIN_DURATION_DAYS = 1.0 / 86_400


def device_order_durations(hits: DataFrame) -> DataFrame:
    """Per device: days from its first hit to its first order, or to the end of the log if it never ordered.

    Only hits inside the activity span count, so skewed device clocks do not stretch
    durations. ``censor`` is 1.0 for an observed order and 0.0 for a censored device.
    Covariates describe the device's activity: log hit count, distinct apps and sessions,
    and whether its first terminal is a PC.
    """
    start = F.lit(f"{SPAN_START} 00:00:00").cast("timestamp")
    end = F.lit(f"{SPAN_END} 00:00:00").cast("timestamp")
    h = hits.where(F.col("gid").isNotNull() & (F.col("ts") >= start) & (F.col("ts") < end))
    log_end = h.agg(F.max("ts")).first()[0]
    per = h.groupBy("gid").agg(
        F.min("ts").alias("first_hit"), F.min(F.when(F.col("method") == "Order", F.col("ts"))).alias("first_order"),
        F.count(F.lit(1)).alias("hits"), F.count_distinct("appkey").alias("apps"),
        F.count_distinct("sid").alias("sessions"), F.min_by("terminal", "ts").alias("terminal"))
    stop = F.coalesce(F.col("first_order"), F.lit(log_end).cast("timestamp"))
    days = (F.unix_micros(stop) - F.unix_micros("first_hit")) / F.lit(86_400_000_000)
    return per.select(
        "gid", F.greatest(days, F.lit(MIN_DURATION_DAYS)).alias("days"),
        F.col("first_order").isNotNull().cast("double").alias("censor"),
        F.array(F.log1p("hits"), F.col("apps").cast("double"), F.log1p("sessions"),
                F.coalesce((F.col("terminal") == "PC").cast("double"), F.lit(0.0))).alias("x"))


def time_to_first_order_survival(spark: SparkSession, root: str) -> DataFrame:
    """Accelerated-failure-time model of days to a device's first order, with 0.3 and 0.6 quantiles."""
    from pyspark.ml.functions import array_to_vector, vector_to_array

    from skein.operators.models import survival_regression

    d = device_order_durations(load(spark, root, "beacons")).select(
        "gid", F.col("days").alias("label"), "censor", array_to_vector("x").alias("features"))
    model = survival_regression(d, "censor", SURVIVAL_QUANTILES)
    out = model.transform(d)
    q = vector_to_array("quantiles")
    return out.select("gid", F.col("label").alias("days"), "censor", F.col("prediction").alias("predicted_days"),
                      q[0].alias("q30"), q[1].alias("q60"))

MASKED_HITS_SQL = r"""
SELECT appkey, sha256('k7-demo' || gid) AS device, sha256('k7-demo' || uid) AS login, sha256('k7-demo' || sid) AS session, method, ts,
       item_id, terminal,
       CASE WHEN regexp_full_match(ip, '[0-9]{1,3}([.][0-9]{1,3}){3}') THEN regexp_replace(ip, '[0-9]+$', '0') END AS network,
       regexp_extract(ref_page, '^[^?#]*') AS page
FROM beacons
"""

SESSION_FUNNEL_SQL = """
WITH hits AS (SELECT appkey, sid, method, ts FROM beacons WHERE appkey IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT appkey, sid, min(ts) AS start, min(ts) FILTER (WHERE method = 'ItemView') AS viewed FROM hits GROUP BY 1, 2),
c AS (SELECT v.*, (SELECT min(ts) FROM hits h WHERE h.appkey = v.appkey AND h.sid = v.sid AND method = 'AddCart' AND ts >= viewed) AS carted FROM v),
o AS (SELECT c.*, (SELECT min(ts) FROM hits h WHERE h.appkey = c.appkey AND h.sid = c.sid AND method = 'Order' AND ts >= carted) AS ordered FROM c)
SELECT appkey, CAST(start AS DATE) AS day, count(*) AS sessions, count(viewed) AS viewed, count(carted) AS carted, count(ordered) AS ordered
FROM o GROUP BY 1, 2
"""
