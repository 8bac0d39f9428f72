"""The catalog table of tracker hits, filed under the day they happened.

Hits arrive in daily log folders, some late and some twice. Each delivery reads its own folder, merges it with the days of the
table that it touches and replaces those days.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.time import utc_date
from skein.session import scratch_path
from skein.sources.files import read_table, write_table_partition
from skein.sources.tables import load


def _digest(columns: list[str]) -> list[Column]:
    """128 bits that name a hit. Which columns are null goes in too, as a hash skips nulls."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return [F.xxhash64(F.lit(k), nulls, *columns).alias(f"_hash{k}") for k in range(2)]


def deliver_hits(filed: DataFrame, table: str, path: str | None = None) -> None:
    """Merge the hits of one log folder into the table, which is created under ``path`` if absent.

    Rows equal in all columns but ``log_day`` are one hit, kept with its earliest ``log_day``. A hit without a time belongs to
    that day. Delivering a folder again changes nothing, so a stopped delivery can simply be repeated. Folders are first
    delivered in the order of their days.

    Stored hits are compared by digest and written back as they are, so only the delivered ones are shuffled whole.
    """
    spark, hit, names = filed.sparkSession, [c for c in filed.columns if c != "log_day"], ["_hash0", "_hash1"]
    rows = filed.groupBy(*hit).agg(F.min("log_day").alias("first_filed")).withColumn("event_day", F.coalesce(utc_date("ts"), "first_filed"))
    if not spark.catalog.tableExists(table):
        write_table_partition(rows, table, ["event_day"], path)
        return
    stored = read_table(spark, table)
    # a hit without a time may be stored under the day on which it was filed first
    undated = stored.where("ts is null").join(filed.where("ts is null").select("uuid"), "uuid", "left_semi")
    days = filed.select(F.coalesce(utc_date("ts"), "log_day").alias("event_day")).union(undated.select("event_day")).distinct()
    stored = stored.where(F.col("event_day").isin([r.event_day for r in days.collect()]))
    new = filed.select(*_digest(hit), "log_day").groupBy(*names).agg(F.min("log_day").alias("log_day"))
    both = stored.select(*_digest(hit), "first_filed").join(new, names).persist()
    try:
        known, late = both.where("first_filed <= log_day").select(*names), both.where("first_filed > log_day").select(*names)
        rows = rows.select("*", *_digest(hit)).join(known, names, "left_anti")
        if not late.isEmpty():  # filed earlier than the table has it
            stored = stored.select("*", *_digest(hit)).join(late, names, "left_anti")
        columns = [*hit, "first_filed", "event_day"]
        write_table_partition(stored.select(columns).unionByName(rows.select(columns)), table, ["event_day"], path)
    finally:
        both.unpersist()


def hits_by_event_day(spark: SparkSession, root: str) -> DataFrame:
    """Deliver all log folders of ``beacons`` in order and read the table back: one row per hit.

    Each source folder has a table of its own, which lives as long as the catalog. Later calls merge into it again.
    """
    hits = load(spark, root, "beacons")
    table = f"hits_{zlib.crc32(root.rstrip('/').encode()):08x}"
    path = scratch_path(spark, table)
    for day in sorted(r.log_day for r in hits.select("log_day").distinct().collect()):
        deliver_hits(hits.where(F.col("log_day") == day), table, path)
    return read_table(spark, table).select("event_day", "first_filed", *[c for c in hits.columns if c != "log_day"])


HITS_BY_EVENT_DAY_SQL = """
SELECT coalesce(CAST(ts AS DATE), min(log_day)) AS event_day, min(log_day) AS first_filed, uuid, appkey, gid, uid, sid, cid, method, ts,
       is_newgid, item_id, terminal, ip, user_agent, ref_page, rs
FROM beacons GROUP BY uuid, appkey, gid, uid, sid, cid, method, ts, is_newgid, item_id, terminal, ip, user_agent, ref_page, rs
"""
