import pytest

from skein.plans import retention as P
from tests.oracle import assert_same

CASES = [
    (P.user_retention, P.USER_RETENTION_SQL),
    (P.retention_with_empty_cohorts, P.RETENTION_WITH_EMPTY_COHORTS_SQL),
    (P.new_users, P.NEW_USERS_SQL),
    (P.cumulative_users, P.CUMULATIVE_USERS_SQL),
    (P.daily_user_counts, P.DAILY_USER_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_small_cohorts(spark):
    from pyspark.sql import functions as F
    from skein.operators.retention import user_retention

    rows = [("app", u, f"2026-03-0{d} 10:00:00") for d, users in ((1, "ab"), (2, "ac"), (3, "b")) for u in users]
    rows += [("app", "a", "2026-03-01 11:00:00"), (None, "z", "2026-03-01 00:00:00"), ("app", None, None)]
    hits = spark.createDataFrame(rows, "appkey string, gid string, t string").withColumn(
        "ts", F.to_timestamp("t"))
    got = {(str(r.base_day), str(r.stat_day), r.bc, r.rc) for r in user_retention(hits).collect()}
    assert got == {("2026-03-01", "2026-03-02", 2, 1), ("2026-03-01", "2026-03-03", 2, 1)}
    got0 = {(str(r.base_day), str(r.stat_day), r.bc, r.rc) for r in user_retention(hits, include_zero=True).collect()}
    assert got0 == got | {("2026-03-02", "2026-03-03", 1, 0)}


def test_daily_update_matches_sql_and_reruns_change_nothing(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    from skein.operators.retention import read_retention_store, update_retention_day
    from skein.sources.tables import load
    from tests.oracle import rows_of_spark, rows_of_sql

    out = P.retention_daily_update(spark, sf0001)
    assert rows_of_spark(out) == rows_of_sql(sf0001, P.RETENTION_DAILY_UPDATE_SQL)

    hits = load(spark, sf0001, "beacons")
    days = sorted({r[0].isoformat() for r in hits.select("log_day").distinct().collect()})
    state, results = f"{scratch}/state", f"{scratch}/results"
    for d in days:
        update_retention_day(hits.where(F.col("log_day") == d), d, state, results)
    before = (rows_of_spark(spark.read.parquet(state)), rows_of_spark(read_retention_store(spark, results)))
    for i, d in enumerate(reversed(days[::7])):
        update_retention_day(hits.where(F.col("log_day") == d), d, state, results)
    update_retention_day(hits.where(F.lit(False)), "2026-06-01", state, results)
    after = (rows_of_spark(spark.read.parquet(state).where("first_day < '2026-06-01'")),
             rows_of_spark(read_retention_store(spark, results).where("stat_day < '2026-06-01'")))
    assert before == after


def test_each_daily_run_reads_its_own_folder(spark, sf0001, monkeypatch):
    from pyspark.sql import functions as F

    read = {}

    def run(hits, day, *_):
        read[day] = [r[0] for r in hits.select(F.input_file_name()).distinct().collect()] if len(read) < 3 else []

    monkeypatch.setattr(P.R, "update_retention_day", run)
    monkeypatch.setattr(P.R, "read_retention_store", lambda *_: None)
    P.retention_daily_update(spark, sf0001)
    assert len(read) > 50 and all(f"/log_day={day}/" in f for day, files in read.items() for f in files)
