import zlib

import numpy as np

from skein.llm import jobs, language


def test_languages_of_held_out_documents(spark, sf01):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang").collect()}
    got = jobs.document_languages(spark, sf01).collect()
    assert len(got) == len(langs) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    held = [r for r in got if r.held_out]
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in held]) > 0.98


def test_gradients_equal_small_steps():
    r = np.random.default_rng(1)
    reader = language.Reader.new(r)
    reader.byte, reader.last = reader.byte.astype(float), reader.last.astype(float)
    codes, pull = r.integers(97, 100, (6, 3)), r.normal(size=(6, language.STATES, 3))
    keep = []
    list(reader.read(codes, keep))
    for weights, grad in zip((reader.byte, reader.last), reader.learn(codes, keep, list(pull)), strict=True):
        for at in zip(*np.nonzero(np.abs(grad) > 1e-3), strict=True):
            found = []
            for step in (1e-3, -2e-3):
                weights[at] += step
                found.append(sum((h * p).sum() for h, p in zip(reader.read(codes), pull, strict=True)))
            weights[at] += 1e-3
            assert abs((found[0] - found[1]) / 2e-3 - grad[at]) < 1e-2 * max(1, abs(grad[at]))


def test_odd_texts(spark):
    # made-up words of two languages
    rows = [(i, ("the cat and the dog " if i % 2 else "il gatto e il cane ") * (1 + i % 5), "en" if i % 2 else "it", "x") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    net = language.fit_languages(docs)
    odd = [(100, None, None, "x"), (101, "", "en", "x"), (102, "12 + 3 = 15 ...", None, "x"), (103, "il gatto e il cane " * 40_000, None, "x"), (None, "the dog", "it", "x"), (None, "the dog", "it", "x")]
    got = language.predict_languages(spark.createDataFrame(odd, docs.schema), net).collect()
    assert [(r.doc_id, r.lang_pred) for r in got] == [(100, "und"), (101, "und"), (102, "und"), (103, "it"), (None, "en"), (None, "en")]
    assert all(0 <= r.score <= 1 for r in got)
    none = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.predict_languages(docs, none).collect()} == {"und"}


def test_long_texts_are_pooled_whole():
    net = language.LanguageNetwork.new(["a", "b", "c"])
    r = np.random.default_rng(3)
    texts = ["".join(r.choice(list("abcdé "), n)) for n in (1, 127, 128, 129, 40_000, 300_000)]
    for text, got in zip(texts, net.pool(texts), strict=True):
        windows = language._windows(np.frombuffer(text.encode(), np.uint8))
        found = net.label(windows.T)
        want = found.transpose(2, 0, 1)[windows != language._PAD].mean(0)
        assert np.allclose(got, want, atol=1e-5)
