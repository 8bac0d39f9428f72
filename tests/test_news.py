from collections import Counter

import pytest

from skein.plans import news as P
from skein.sources.tables import load
from tests import text_reference as R
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_search_news_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(P.search_news(spark, root), root, P.SEARCH_NEWS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_term_counts_and_vocabulary(spark, request, which):
    root = request.getfixturevalue(which)
    terms = R.usable_terms({r.term for r in load(spark, root, "lexicon").collect()})
    rows = [r for r in load(spark, root, "news").collect() if r.body is not None]
    want = Counter()
    for r in rows:
        want.update(R.segment(r.body, terms))
    got = {r.term: r["count"] for r in P.news_term_counts(spark, root).collect()}
    assert got == dict(want)
    v = P.news_vocabulary_size(spark, root).first()
    assert (v.terms, v.documents) == (len(want), len({r.news_id for r in rows}))


def test_topics_shape(spark, sf001):
    rows = P.discover_topics(spark, sf001).collect()
    assert sorted(r.topic for r in rows) == list(range(P.TOPICS))
    corpus = {t for r in P.topic_tokens(spark, sf001).collect() for t in r.tokens}
    for r in rows:
        assert len(r.terms) == P.TOPIC_TERMS == len(set(r.terms))
        assert set(r.terms) <= corpus
        assert all(0 < w <= 1 for w in r.weights)
        assert all(a >= b for a, b in zip(r.weights, r.weights[1:]))


def test_classify_news_predicts_training_tags(spark, sf001):
    out = P.classify_news(spark, sf001).collect()
    tags = {r.tag for r in load(spark, sf001, "news").collect() if r.tag is not None}
    assert out and all(r.predicted_tag in tags for r in out)
