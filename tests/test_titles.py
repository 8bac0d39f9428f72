import random
from collections import Counter

import pytest

from skein.operators import text as T
from skein.plans import titles as P
from skein.sources.tables import load
from tests import text_reference as R
from tests.oracle import assert_same


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data(request, spark):
    root = request.getfixturevalue(request.param)
    lex = [(r.term, r.tag) for r in load(spark, root, "lexicon").collect()]
    prods = {}
    for r in load(spark, root, "products").collect():
        prods[r.product_id] = r
    return root, lex, prods


@pytest.mark.parametrize("job,sql", [(P.normalize_titles, P.NORMALIZE_TITLES_SQL),
                                     (P.category_index, P.CATEGORY_INDEX_SQL),
                                     (P.merge_short_titles, P.MERGE_SHORT_TITLES_SQL)],
                         ids=["normalize_titles", "category_index", "merge_short_titles"])
def test_matches_sql(spark, data, job, sql):
    root = data[0]
    assert_same(job(spark, root), root, sql)


def test_merge_by_window_agrees(spark, data):
    root = data[0]
    a = sorted(P.merge_short_titles(spark, root).collect())
    b = sorted(P.merged_titles_by_window(spark, root).select("category", "run", "brands", "titles").collect())
    assert a == b


def test_segmentation(spark, data):
    root, lex, prods = data
    terms = R.usable_terms({t for t, _ in lex})
    got = {r.product_id: r.tokens for r in P.segment_titles(spark, root).collect()}
    want = {k: R.segment(p.title, terms) for k, p in prods.items() if p.title is not None}
    assert got == want
    for k, toks in got.items():
        assert all(t in prods[k].title for t in toks)


def test_prepared_tokens_and_stages(spark, data):
    root, lex, prods = data
    terms = R.usable_terms({t for t, _ in lex})
    units = {t for t, g in lex if g == "unit"}
    med = {t for t, g in lex if g == "med"}
    titled = {k: p for k, p in prods.items() if p.title is not None}
    assert {r.product_id: r.tokens for r in P.tag_units(spark, root).collect()} == {
        k: R.tag_units(R.segment(p.title, terms), units) for k, p in titled.items()}
    med_rows = {r.product_id: r.tokens for r in P.tag_medicine_terms(spark, root).collect()}
    assert med_rows == {k: R.tag_med(R.segment(p.title, terms), med) for k, p in titled.items()}
    prep = {r.product_id: (r.category, r.tokens) for r in P.prepare_title_tokens(spark, root).collect()}
    assert prep == {k: (p.category, R.prepare(p.title, p.brand, lex)) for k, p in titled.items()}
    grams = {r.product_id: r.ngrams for r in P.title_ngrams(spark, root).collect()}
    for k, p in titled.items():
        toks = R.segment(p.title, terms)
        assert grams[k] == [" ".join(toks[i:i + 3]) for i in range(len(toks) - 2)]


def test_feature_tables(spark, data):
    root, lex, prods = data
    docs = {k: R.prepare(p.title, p.brand, lex) for k, p in prods.items() if p.title is not None}
    tfidf = {(r.product_id, r.term): r.weight for r in P.title_tfidf(spark, root).collect()}
    want = R.tfidf(docs)
    assert tfidf.keys() == want.keys()
    assert all(abs(tfidf[k] - want[k]) < 1e-9 for k in want)
    hashed = {(r.product_id, r.bucket): r["count"] for r in P.title_hashed_tf(spark, root).collect()}
    want_h = Counter()
    for k, toks in docs.items():
        for t in toks:
            want_h[(k, R.murmur3_32(t.encode("utf-8")) % 100_000)] += 1
    assert hashed == {k: float(v) for k, v in want_h.items()}
    counts = {(r.product_id, r.term): r["count"] for r in P.title_count_vectors(spark, root).collect()}
    df = Counter(t for toks in docs.values() for t in set(toks))
    vocab = {t for t, d in df.items() if d >= P.MIN_DF}
    assert counts == {(k, t): c for k, toks in docs.items() for t, c in Counter(toks).items() if t in vocab}


def test_chi_square(spark, data):
    root, lex, prods = data
    labelled = {k: p for k, p in prods.items() if p.title is not None and p.category is not None}
    docs = {k: set(R.prepare(p.title, p.brand, lex)) for k, p in labelled.items()}
    chi = R.chi_square(docs, {k: p.category for k, p in labelled.items()})
    got = P.term_chi_square_top(spark, root).collect()
    order = sorted(chi.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))[: P.CHI_SQUARE_TOP]
    assert [r.term for r in sorted(got, key=lambda r: r.rank)] == [t for t, _ in order]
    assert all(abs(r.chi2 - chi[r.term]) < 1e-6 for r in got)


def test_segmentation_with_any_dictionary(spark):
    r = random.Random(6)
    chars = "中文字典词。 \u3000ab1.2"
    texts = ["".join(r.choices(chars, k=r.randint(0, 40))) for _ in range(400)] + ["中" * 100_000, "a1" * 50_000 + "。1.5kg 2.", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    for size in (0, 3, 3000):
        terms = {"".join(r.choices(chars, k=r.randint(1, 6))) for _ in range(size)}
        lexicon = spark.createDataFrame([(t,) for t in [*terms, None, ""]], "term string")
        got = {x.id: x.tokens for x in T.segment(docs, "id", "t", lexicon).collect()}
        assert got == {k: R.segment(t, R.usable_terms(terms)) for k, t in enumerate(texts) if t is not None}


def test_merged_runs_match_sql_on_more_rows(spark, sf01):
    assert_same(P.merge_short_titles(spark, sf01), sf01, P.MERGE_SHORT_TITLES_SQL)
