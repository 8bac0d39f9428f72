import random
import re
from collections import Counter, defaultdict

import pytest

from skein.llm import phrases


def _expected(rows, least_count, cover=100, top=2000):
    """Counts all phrases one by one."""
    f, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", phrases.lower_ascii(text or "")):
            words = [w for w in re.split(r"[ \t]", piece) if w]
            sizes[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    for lang, own in f.items():
        often, scored = {p: a for p, a in own.items() if a >= least_count and len(p) > 1}, []
        for p, a in often.items():
            if not any(len(q) > len(p) and 100 * b >= cover * a and f" {' '.join(p)} " in f" {' '.join(q)} " for q, b in often.items()):
                n = sizes[lang]
                score, _, k = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k, k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]], n))
        for rank, (score, a, p, left, right, n) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, n, -score


@pytest.mark.parametrize(("held", "cover"), [(400_000, 100), (5, 60)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, held, cover):
    monkeypatch.setattr(phrases, "HELD_WORDS", held)
    monkeypatch.setattr(phrases, "HELD_TEXT", held)
    r = random.Random(8)
    common = ["a", "B", "c", "dé", "É", "new york city", "of the", "x\ty"]
    rare = [f"w{k}" for k in range(300)]
    rows = [(" ".join(r.choice(common if r.random() < 0.8 else rare) + r.choice(["", "", "", ".", ",", "\n"]) for _ in range(r.randint(0, 90))), r.choice(["en", "fr", None])) for _ in range(120)]
    rows += [(None, "en"), ("", None), ("same words here " * 3000, "de"), rows[0], rows[0]]
    docs = spark.createDataFrame([(i, t, g, 1) for i, (t, g) in enumerate(rows)], "doc_id long, text string, lang string, n int")
    got = phrases.best_phrases(phrases.frequent_phrases(docs, least_count=12), cover=cover, top=50).collect()
    want = list(_expected(rows, 12, cover, 50))
    assert len(want) > 40 and sorted(map(tuple, got)) == sorted(want)


def test_no_texts(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.best_phrases(phrases.frequent_phrases(docs)).count() == 0


def test_products_beyond_64_bits(spark):
    big = 3 * 10**12
    rows = [("en", "", 7 * big), ("en", "a", 2 * big + 1), ("en", "b", big + 5), ("en", "a b", big)]
    (got,) = phrases.best_phrases(spark.createDataFrame(rows, "lang string, phrase string, n long")).collect()
    assert got.score == 1000 * big * 7 * big // ((2 * big + 1) * (big + 5))
