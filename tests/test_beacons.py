import itertools

import pytest

from skein.plans import beacons as P
from tests.oracle import assert_same

CASES = [
    (P.action_counts, P.ACTION_COUNTS_SQL),
    (P.agent_family_counts, P.AGENT_FAMILY_COUNTS_SQL),
    (P.crawler_hits_by_app, P.CRAWLER_HITS_BY_APP_SQL),
    (P.busiest_app_per_day, P.BUSIEST_APP_PER_DAY_SQL),
    (P.distinct_hits, P.DISTINCT_HITS_SQL),
    (P.hit_quality_counts, P.HIT_QUALITY_COUNTS_SQL),
    (P.hourly_hits, P.HOURLY_HITS_SQL),
    (P.order_terminal_histogram, P.ORDER_TERMINAL_HISTOGRAM_SQL),
    (P.top_items_per_app, P.TOP_ITEMS_PER_APP_SQL),
    (P.masked_hits, P.MASKED_HITS_SQL),
    (P.session_funnel, P.SESSION_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def _brute_itemsets(baskets, min_support):
    baskets = [set(b) for b in baskets if b]
    need = min_support * len(baskets)
    items = sorted(set().union(*baskets))
    out = {}
    for k in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, k):
            f = sum(1 for b in baskets if set(combo) <= b)
            if f >= need:
                out[combo] = f
                found = True
        if not found:
            break
    return out


def test_itemsets_match_brute_force(spark, sf001):
    from skein.sources.tables import load

    baskets = [r.items for r in P.session_baskets(load(spark, sf001, "beacons")).collect()]
    got = {tuple(r.items): r.freq for r in P.frequent_itemsets(spark, sf001).collect()}
    assert got == _brute_itemsets(baskets, P.BASKET_MIN_SUPPORT)
    assert got, "the promoted products should be frequent"


def test_itemsets_small(spark):
    from skein.operators.itemsets import frequent_itemsets

    rows = [([1, 2, 3],), ([1, 2],), ([2, 3],), ([],), ([5, 5, 1],)]
    df = spark.createDataFrame(rows, "items array<bigint>")
    got = {tuple(r.items): r.freq for r in frequent_itemsets(df, 0.5).collect()}
    assert got == _brute_itemsets([[1, 2, 3], [1, 2], [2, 3], [5, 1]], 0.5)


def test_survival_model(spark, sf001):
    from pyspark.sql import functions as F

    out = P.time_to_first_order_survival(spark, sf001).cache()
    n = out.count()
    assert n > 0
    assert out.where(F.col("days") <= 0).isEmpty()
    assert out.where(~F.col("censor").isin(0.0, 1.0)).isEmpty()
    assert out.where(F.col("q30") > F.col("q60")).isEmpty()
    assert out.select("gid").distinct().count() == n
