import random
from collections import defaultdict
from datetime import date
from math import ceil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skein.functions import quantiles as Q
from skein.functions.time import utc_date
from skein.operators import partitions as O
from skein.plans import summaries as P
from skein.sources.tables import load


def test_fold_of_a_hot_key_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr(O, "HELD_KEYS", 5)
    r = random.Random(3)
    rows = [(r.choice(["hot"] * 20 + ["a", "b", None, *"cdefghij"]), r.randint(-9, 9)) for _ in range(20_000)]
    want = defaultdict(int)
    for key, n in rows:
        want[key] += n
    pack = lambda n: str(int(n)).encode()
    df = spark.createDataFrame(rows, "k string, n int").repartition(6)
    got = O.fold_by_key(df, ["k"], lambda b: pack(b["n"].sum()), lambda s: pack(sum(map(int, s))))
    assert {x.k: int(x.state) for x in got.collect()} == want
    assert O.fold_by_key(df.limit(0), ["k"], lambda b: b"0", lambda s: s[0]).count() == 0


def test_setup_runs_once_a_task(spark):
    made = spark.sparkContext.accumulator(0)

    def setup():
        made.add(1)
        return 10

    df = spark.range(0, 100_000, numPartitions=5)
    got = O.map_partitions(df, setup, lambda ten, b: pd.DataFrame({"n": [int(b["id"].sum()) * ten]}), "n long").collect()
    assert sum(x.n for x in got) == 10 * sum(range(100_000)) and len(got) > 5 and made.value == 5


def test_merged_quantiles_stay_close():
    r = np.random.default_rng(5)
    parts = [r.choice([r.normal(size=n), r.integers(0, 3, n).astype(float)]) for n in r.integers(1, 5000, 300)]
    merger = O._Merger(Q.merge)
    for p in parts:
        merger.add(Q.summarize(p))
    numbers, summary = np.sort(np.concatenate(parts)), merger.result()
    assert Q.size(summary) == len(numbers) and len(summary) < 40_000
    for share in (0.001, 0.05, 0.5, 0.95, 1.0):
        place, off = ceil(share * len(numbers)) - 1, len(numbers) // 200
        assert numbers[max(place - off, 0)] <= Q.quantile(summary, share) <= numbers[min(place + off, len(numbers) - 1)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rolling_users_are_close(spark, request, which):
    root = request.getfixturevalue(which)
    days = defaultdict(set)
    rows = load(spark, root, "beacons").where("appkey is not null and gid is not null and ts is not null")
    for x in rows.select("appkey", "gid", F.unix_date(utc_date("ts")).alias("day")).distinct().collect():
        days[x.appkey, x.day].add(x.gid)
    got = {(x.appkey, (x.day - date(1970, 1, 1)).days): x for x in P.rolling_active_users(spark, root).collect()}
    assert got.keys() == days.keys()
    for (app, day), x in got.items():
        for span, found in ((7, x.week_users), (30, x.month_users)):
            exact = len(set().union(*(days.get((app, day - k), set()) for k in range(span))))
            assert abs(found - exact) <= max(1, exact / 10)
