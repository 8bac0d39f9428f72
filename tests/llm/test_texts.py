import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from skein.llm import chat, fingerprints, html_text, jobs, line_dedup


def test_control_strings_survive_a_round_trip():
    r = random.Random(2)
    bits = ["\\", "</s>", "[INST]", " [/INST]", "<", "[", "a", "<|image|>", "[\\INST]", " ", "[:]", "/s>"]  # made up to confuse a reader
    for _ in range(3000):
        turns = [(r.choice([*chat.OPEN, "tool", "", " [:] "]), "".join(r.choices(bits, k=r.randint(0, 6)))) for _ in range(3)]
        made = [chat.format_turn(role, [{"type": "text", "text": t}]) for role, t in turns]
        assert list(chat.read_turns("".join(m["chunk"] for m in made))) == turns
        for (role, t), m in zip(turns, made, strict=True):
            assert chat.unescape(m["chunk"][m["loss_start"] : m["loss_end"]]) == (t if role == "assistant" else "")


def test_parts_become_placeholders_in_order(spark):
    # a made-up turn with one part of each type
    parts = [
        ("text", "see <|image|> ", None, None, None, None, None), ("image", None, "a.png", 28, 15, None, None),
        ("audio", None, "b.wav", None, None, 2.0, None), None, ("document", None, "c.pdf", None, None, None, 3), ("text", None, None, None, None, None, None),
    ]
    rows = [(1, "user", parts), (2, None, None), (3, "assistant", [])]
    turns = spark.createDataFrame(rows, f"turn int, role string, content array<{chat.PART}>")
    one, two, three = chat.format_turns(turns, content="content").orderBy("turn").collect()
    assert one.chunk == "[INST] see <\\|image|> <|image|><|audio|><|document|> [/INST]"
    assert [(a.type, a.ref, a.tokens) for a in one.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 50), ("document", "c.pdf", 1536)]
    assert all(one.chunk[a.position :].startswith(chat.PLACEHOLDERS[a.type]) for a in one.attachments)
    assert two.chunk == "[ROLE]  [:]  [/ROLE]" and three.chunk == "[ANS] </s>"


# made-up pages of one site; only the middle differs
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><header>Site</header>
<ul class=menu><li><a href=/a>Home</a></ul><div class="teaser">Read our magazine</div><div id="{id}" class="story"><h1>{title}</h1><p>One &amp; <b>two<br>three
<p>{body}<!-- <p>no --></p><div class="comments"><p>Nice!</p></div></div><div class="links"><a href=x>{title} more</a></div><footer>&copy;</footer></body></html>"""


@pytest.mark.parametrize("first", ["<a href=#c>Skip to content</a>", "<h1>Site name</h1>"])
def test_fixed_text_around_an_article_leaves_the_article(spark, first):
    rows = [(f"https://a.example/{i}", f"<html><body>{first}<article><p>Story number {i}</p></article></body></html>") for i in range(6)]
    got = html_text.extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r.text for r in got) == [f"Story number {i}" for i in range(6)]


def test_parts_of_the_template_that_some_pages_have_are_left_out(spark):
    page = '<body>{hint}<article id="post-{i}" class="post"><div class=by>All rights reserved</div><p>Story number {i} told at some length</p></article></body>'
    rows = [(f"https://a.example/{i}", page.format(i=i, hint="<div class=box>We are moving house</div>" * (i % 2))) for i in range(12)]
    rows += [(f"https://b.example/{i}", page.format(i=f"{'abcdefgh'[i]}-slug", hint="")) for i in range(8)]
    got = html_text.extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert all(r.text.startswith("Story number") and "\n" not in r.text for r in got), got


@pytest.mark.parametrize(
    "around", ['<body class="has-sidebar"><div>{}</div>', '<body><div id="content" class="no-sidebar">{}</div>', '<body><article class="social-policy">{}</article>', '<body><form id="page">{}</form>']
)
def test_a_word_in_a_name_does_not_drop_the_article(spark, around):
    text = "<p>Story number {} told at some length</p>"
    page = around + '<div class="comments"><p>Nice, {}!</p></div></body>'
    rows = [(f"https://{h}.example/{i}", page.format(text.format(i), i)) for h, n in (("a", 6), ("b", 1)) for i in range(n)]
    got = html_text.extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r.text for r in got) == sorted(f"Story number {i} told at some length" for i in [*range(6), 0])


def _line(r, words):
    return " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(words))


def test_repeated_passages_stay_once(spark):
    r = random.Random(6)
    shared, long_line, notice = [_line(r, 12) for _ in range(12)], _line(r, 60), "Released under a licence."
    docs = [(i, "\n".join([*(_line(r, 9) for _ in range(i % 5)), *shared, *(_line(r, 9) for _ in range(3)), notice])) for i in range(8)]
    docs += [(20 + i, "\n".join([_line(r, 8), long_line, _line(r, 8)])) for i in range(4)]
    clean = [(40, "\n".join(_line(r, 9) for _ in range(20))), (41, notice), (42, None), (43, ""), (44, "\n\n"), (None, "x")]
    frame = spark.createDataFrame([(i, t, "x", 5) for i, t in [*docs, *clean, docs[0]]], "doc_id long, text string, removed_chars string, hash int")
    got = {x.doc_id: x for x in line_dedup.remove_repeated_chunks(frame).collect()}
    assert frame.count() == line_dedup.remove_repeated_chunks(frame).count() and got[0].text == docs[0][1] and got[20].text == docs[8][1]
    for i in range(1, 8):
        assert not any(s in got[i].text for s in shared) and notice in got[i].text
    for i in range(21, 24):
        assert long_line not in got[i].text and got[i].text.count("\n") == 1
    for i, t in clean:
        assert got[i].text == t and not got[i].removed_chars


def test_a_passage_repeated_within_a_document_stays_once(spark):
    r = random.Random(7)
    passage = "\n".join(_line(r, 20) for _ in range(4))
    docs = spark.createDataFrame([(1, f"{passage}\nA b.\n{passage}"), (2, "\n".join(["Same here."] * 400))], "doc_id long, text string")
    got = {x.doc_id: x.text for x in line_dedup.remove_repeated_chunks(docs).collect()}
    assert got[1] == f"{passage}\nA b." and 25 <= got[2].count("Same") < 60


def test_every_run_of_enough_words_holds_a_chunk():
    r = random.Random(11)
    for _ in range(300):
        lines = [_line(r, r.choice([0, 1, 8, 20, 49, 50, 70])) for _ in range(r.randint(1, 12))]
        text = "\n".join(lines)
        runs = {text[a:b] for a, b, _ in line_dedup.chunks(text)}
        want = set()
        words = [len(x.split()) for x in lines]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                whole = sum(words[a : b + 1])
                if whole >= 50 and words[a] and words[b] and (whole - words[a] < 50 or whole - words[b] < 50):
                    want.add("\n".join(lines[a : b + 1]))
        assert runs <= want
        for a in range(len(lines)):  # every line of a long enough text lies in a chunk
            assert sum(words) < 50 or not words[a] or any(lines[a] in x for x in runs)


@pytest.mark.parametrize("space", ["\t", "\u00a0"])
def test_words_parted_by_other_spaces_make_a_passage(space):
    text = _line(random.Random(12), 60).replace(" ", space)
    assert [c[:2] for c in line_dedup.chunks(text)] == [(0, len(text))]


def test_different_passages_stay(spark):
    r = random.Random(8)
    docs = [(i, "\n".join(_line(r, 60) for _ in range(3))) for i in range(5)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {(x.doc_id, x.text) for x in line_dedup.remove_repeated_chunks(frame).collect()} == set(docs)


def test_broken_pages_keep_their_text():
    assert html_text.main_text("<p>a<svg/>b</p><p title=don't>c</p><svg viewBox='0'><text>no</text></svg><p>d") == "ab\nc\nd"
    assert html_text.main_text("<p>a</p><button><p>b</p><select><p x='>c</p><script>d") == "a\nb\nc"
    section = '<article><section id="search"><h2>Search</h2><p>Binary search</p></section><section id="comments">Nice</section><section class="related">x</section></article>'
    assert html_text.main_text(section) == "Search\nBinary search"


@pytest.mark.parametrize("part", ["<a ", "<button>", "<svg>", "<!", "<script ", "<p class='", '<div id="x>', "< ", "<!-- ", "</p", "<a =", "<div></ul>"])
def test_time_grows_with_the_length_of_broken_pages(part):
    start = time.perf_counter()
    html_text.main_text(part * (1_000_000 // len(part)))
    assert time.perf_counter() - start < 20


def test_fingerprints(spark):
    r = random.Random(9)
    words = [_line(r, 1) for _ in range(2000)]
    texts = [" ".join(r.choices(words, k=r.choice([40, 200, 900]))) for _ in range(300)]
    rows = [(i, t, t.upper() + " !", " ".join(t.split()[: 9 * len(t.split()) // 10]), texts[i - 1]) for i, t in enumerate(texts)]
    rows += [(1000, None, "", "zzz", texts[0]), (1001, "", "", "", ""), rows[3]]
    docs = spark.createDataFrame(rows, "id long, text string, same string, near string, other string")
    made = fingerprints.fingerprint(docs, fingerprints.fit_lexicon(docs), {"text": "a", "same": "b", "near": "c", "other": "d"}).select("id", "a", "b", "c", "d")
    got = {x.id: x for x in made.select("*", fingerprints.likeness("a", "c").alias("near"), fingerprints.likeness("a", "d").alias("other")).collect()}
    assert len(got) == 302 and all(x.a == x.b for x in got.values())
    own = [got[i] for i in range(300)]
    assert all(0 <= x.near <= 1 for x in got.values())
    assert np.mean([x.near for x in own]) > 0.6 and np.mean([x.other for x in own]) < 0.1
    assert np.mean([x.near > x.other for x in own]) > 0.95


def test_fingerprints_rest_on_all_telling_words(spark):
    r = random.Random(10)
    common, rare = [_line(r, 1) for _ in range(1500)], [_line(r, 1) for _ in range(900)]
    told = [r.sample(rare, 60) for _ in range(60)]
    rows = [(i, " ".join(common + t), " ".join(common + t[:50]), " ".join(common + told[i - 1])) for i, t in enumerate(told)]
    docs = spark.createDataFrame(rows, "id long, text string, near string, other string")
    made = fingerprints.fingerprint(docs, fingerprints.fit_lexicon(docs), {"text": "a", "near": "b", "other": "c"})
    got = made.select(fingerprints.likeness("a", "b").alias("near"), fingerprints.likeness("a", "c").alias("other")).collect()
    assert len(got) == 60 and all(x.near > 0.5 > x.other for x in got)


def test_texts_without_telling_words_are_not_alike(spark):
    docs = spark.createDataFrame([(i, f"one{i} two{i} three{i}", f"one{i + 1} two{i + 1}") for i in range(30)], "id long, text string, other string")
    made = fingerprints.fingerprint(docs, fingerprints.fit_lexicon(docs), {"text": "a", "other": "b"})
    assert {r.x for r in made.select(fingerprints.likeness("a", "b").alias("x")).collect()} == {0.0}
    assert made.select("a").distinct().count() == 30


def test_quality_of_held_out_documents(spark, sf01):
    got = {r.doc_id: r for r in jobs.document_quality(spark, sf01).collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    held = [i for i in labels if i in got and zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(got[i].held_out for i in held) and len(held) > 300
    right = {q: np.mean([got[i].predicted == q for i in held if labels[i] == q]) for q in (0, 1)}
    assert right[1] > 0.97 and right[0] > 0.85, right


@pytest.mark.parametrize("label", [None, 0, 1])
def test_quality_without_two_classes(spark, label):
    from skein.llm.quality import fit_quality, score_quality

    texts = [Row(doc_id=1, text="a"), Row(doc_id=2, text=None), Row(doc_id=3, text="x" * 100_000), Row(doc_id=None, text="b")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    marks = spark.createDataFrame([(1, label), (2, label), (3, None), (None, label)], "doc_id long, quality int")
    got = {r.score for r in score_quality(docs, fit_quality(docs, marks)).collect()}
    assert len(got) == 1 and (got.pop() > 0.5) == (label != 0)
