import random
from collections import Counter

import pytest

from skein.llm import spelling


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    k = next((i for i, c in enumerate(short) if c != long[i]), len(short))
    return short[k:] == long[k + 1 :] or short[k + 1 :] == long[k + 1 :] and len(a) == len(b)


def _expected(counts, ratio=5):
    out = {}
    for w, n in counts.items():
        near = [(-counts[v], v) for v in counts if _near(w, v)]
        best = min(near, default=None)
        form = best if best and -best[0] >= ratio * n else None
        out[w] = (form and form[1], n, len(near), form and -form[0])
    for w, (form, *rest) in out.items():
        root = w
        while out[root][0]:
            root = out[root][0]
        yield (w, form, root, *rest)


@pytest.mark.parametrize("list_words", [20_000, 7])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, list_words):
    monkeypatch.setattr(spelling, "LIST_WORDS", list_words)
    r = random.Random(4)
    made = {"".join(r.choices("abé", k=r.randint(1, 6))) for _ in range(500)} | {"aaaaaaaa", "aaaaaaa", "ab" * 40, "ab" * 40 + "a"}
    counts = {w: 5 ** r.randint(0, 6) for w in made}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {tuple(x) for x in spelling.group_variants(words).collect()}
    assert got == set(_expected(counts))


def test_words_are_counted_over_whole_texts(spark):
    long = "Ünder STRASSE " * 9000
    texts = [long, None, "", "straße under×now", "12 ... 34", "strasse"]
    docs = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "doc_id long, text string, word string")
    want = Counter(w for t in texts if t for w in spelling.RUN.findall(spelling.lower_ascii(t)))
    got = {x.word: x.n for x in spelling.count_words(docs, least_length=5, least_count=1).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 5} and got["Ünder"] == 9000 and got["strasse"] == 9001
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).count() == 0
