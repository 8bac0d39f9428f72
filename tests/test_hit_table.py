import datetime as dt

import pytest

from skein.plans import hit_table as P
from skein.sources import files
from skein.sources.tables import load
from tests.oracle import assert_same


def test_replacing_one_day_keeps_the_others(spark, scratch):
    name, path = "replaced_days", f"{scratch}/table"
    schema = "n int, day date"
    a, b, c = (dt.date(2026, 3, k) for k in (1, 2, 3))
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    files.write_table_partition(spark.createDataFrame([(1, a), (2, b)], schema), name, ["day"], path)
    files.write_table_partition(spark.createDataFrame([(3, b), (4, c)], schema), name, ["day"], path)
    assert sorted(tuple(r) for r in files.read_table(spark, name).collect()) == [(1, a), (3, b), (4, c)]
    assert [r.n for r in files.read_table(spark, name, files.F.col("day") == b).collect()] == [3]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_delivered_hits(spark, request, which):
    root = request.getfixturevalue(which)
    table = P.hits_by_event_day(spark, root)
    assert_same(table, root, P.HITS_BY_EVENT_DAY_SQL)
    hits = load(spark, root, "beacons")
    name = next(t.name for t in spark.catalog.listTables() if t.name.startswith("hits_") and spark.table(t.name).count() == table.count())
    for day in (dt.date(2026, 4, 2), dt.date(2026, 3, 5)):  # again, in another order
        P.deliver_hits(hits.where(files.F.col("log_day") == day), name)
    spark.catalog.refreshTable(name)
    assert_same(spark.table(name).select(table.columns), root, P.HITS_BY_EVENT_DAY_SQL)


def test_hits_filed_again_earlier_or_without_values(spark, scratch):
    """Made-up hits: one comes again later, one turns out to be filed earlier, and a missing list is not an empty one."""
    a, b = dt.date(2026, 3, 2), dt.date(2026, 3, 1)
    hit = "uuid string, ts timestamp, rs array<int>, log_day date"
    at = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    for rows in ([("u", at, None, a), ("u", at, None, a)], [("u", at, None, b), ("u", at, [], b), ("v", at, [1], b)], [("v", at, [1], a), ("w", at, [], a)]):
        P.deliver_hits(spark.createDataFrame(rows, hit), "made_up_hits", f"{scratch}/hits")
        stored = files.read_table(spark, "made_up_hits")
    assert sorted((r.uuid, str(r.rs), r.first_filed) for r in stored.collect()) == [("u", "None", b), ("u", "[]", b), ("v", "[1]", b), ("w", "[]", a)]
    assert not [c for c in stored.columns if c.startswith("_")]
