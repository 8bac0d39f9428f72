import random
import re

import numpy as np
import pandas as pd
import pytest

from skein.llm import shingle_join
from skein.llm.shingle_join import join_similar, link_sets, shingles


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _set(text, k):
    w = _words(text)
    return {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else ({tuple(w)} if w else set())


def _components(rows, percent, k):
    """By comparing all pairs of rows."""
    sets = [_set(t, k) for _, t in rows]
    group = list(range(len(rows)))

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            linked = sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b])
            if rows[a][0] is not None and rows[b][0] is not None and (linked or rows[a][0] == rows[b][0]):
                group[root(a)] = root(b)
    least = {}
    for k, (i, _) in enumerate(rows):
        if i is not None:
            least[root(k)] = min(i, least.get(root(k), i))
    return sorted((-1 if i is None else i, len(s), least.get(root(k), -1)) for k, ((i, _), s) in enumerate(zip(rows, sets)))


def _rows(seed, n):
    """Made-up documents of all sizes with copies that differ a little."""
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = []
    while len(texts) < n:
        if texts and r.random() < 0.7:
            w = r.choice(texts[-40:]).split(" ")
            for _ in range(r.choice([0, 1, 1, 2, 4])):
                at = r.randrange(len(w) + 1)
                w[at : at + r.choice([0, 1])] = r.choices(vocabulary, k=r.choice([0, 1, 1, 3]))
            texts.append(" ".join(w))
        else:
            texts.append(" ".join(r.choices(vocabulary, k=r.choice([1, 2, 5, 12, 30, 60, 150, 400]))))
    return list(enumerate(texts))


@pytest.mark.parametrize("percent,words", [(90, 3), (80, 5)])
def test_equals_comparison_of_all_pairs(spark, percent, words):
    rows = _rows(percent, 900)
    rows += [(2000, None), (2001, ""), (2002, " \t\n"), (2003, "one two"), (2004, "ONE\x0btwo"), (2005, "É é"), (2006, "é é")]
    rows += [(3, rows[3][1]), (5, rows[40][1]), (None, rows[7][1]), (None, None)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, component_id int, key string")
    got = join_similar(docs, percent, words).collect()
    ours = sorted((-1 if r.doc_id is None else r.doc_id, r.n_shingles, -1 if r.component_id is None else r.component_id) for r in got)
    assert ours == _components(rows, percent, words)


def test_large_group_of_near_copies_is_split_and_stays_whole(spark, monkeypatch):
    r = random.Random(4)
    base = [f"v{i}" for i in range(120)]
    rows = [(i, " ".join(w if r.random() > 0.012 else f"x{r.random()}" for w in base)) for i in range(700)]
    monkeypatch.setattr("skein.llm.shingle_join.BLOCK_SETS", 100)
    got = join_similar(spark.createDataFrame(rows, "doc_id long, text string"), 90, 3).collect()
    assert sorted((x.doc_id, x.n_shingles, x.component_id) for x in got) == _components(rows, 90, 3)


def test_near_copies_are_sent_about_once_however_many_there_are(spark):
    n, blocks, apart = 20_000, 40, 5
    family = spark.range(n).selectExpr("id", "0L as component")
    sizes = spark.createDataFrame([(0, blocks)], "component long, blocks int")
    units = shingle_join._first_units(family, sizes)
    assert n <= units.count() <= n + shingle_join.COMMON_SETS * blocks
    stars = family.where(f"id > 0 and id < {n - apart}")
    assert shingle_join._further_units(family, sizes, family.where("id > 0")).count() == 0
    further = shingle_join._further_units(family, sizes, stars)
    assert n <= further.count() <= n + apart * blocks
    met = further.where(f"doc_id >= {n - apart}").withColumnRenamed("doc_id", "other").join(further, "unit")
    assert met.select("other", "doc_id").distinct().count() == apart * n


def test_a_passage_that_all_have_makes_no_candidates(spark, monkeypatch):
    r = random.Random(6)
    notice = " ".join(f"n{i}" for i in range(45))
    rows = [(i, notice + " " + " ".join(f"x{r.random()}" for _ in range(r.randrange(90, 110)))) for i in range(400)]
    sent = []

    def seen(family, blocks, made=shingle_join._first_units):
        sent.append(family.count())
        return made(family, blocks)

    monkeypatch.setattr(shingle_join, "_first_units", seen)
    assert join_similar(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id <> component_id").count() == 0
    assert sent[0] < 40


def test_large_family_is_rid_of_sets_that_link_with_none(spark, monkeypatch):
    r = random.Random(8)
    notice = " ".join(f"n{i}" for i in range(75))
    rows = [(i, notice + " " + " ".join(f"x{r.random()}" for _ in range(r.randrange(20, 26)))) for i in range(300)]
    rows += [(300 + i, rows[i][1] + " end") for i in range(5)] + [(7, rows[9][1]), (7, notice)]
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 50)
    sent = []

    def seen(family, blocks, made=shingle_join._first_units):
        sent.append(family.count())
        return made(family, blocks)

    monkeypatch.setattr(shingle_join, "_first_units", seen)
    got = join_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((x.doc_id, x.n_shingles, x.component_id) for x in got.collect()) == _components(rows, 80, 5)
    assert sent[0] < 40


def test_empty_table(spark):
    assert join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_links_need_no_more_than_one_each():
    sets = [np.arange(k, k + 40, dtype=np.uint64) for k in range(30)]
    assert len(link_sets(list(range(30)), sets, 90)) == 29
    assert link_sets([0, 1], [sets[0], sets[20]], 90) == []


def test_few_rows_are_held_at_a_time():
    rows = pd.DataFrame({"doc_id": range(2 * shingle_join.HELD_ROWS + 1)})
    parts = list(shingle_join._few_rows(iter([rows, rows[:0]])))
    assert pd.concat(parts).equals(rows)
    assert max(map(len, parts)) == shingle_join.HELD_ROWS


def test_long_text_without_blanks():
    assert len(shingles("x" * 300_000)) == 1
