import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from skein.llm import bpe, packing, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_BPE, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def _texts():
    """Made-up texts of odd characters; long ones are encoded in parts."""
    r = random.Random(3)
    kinds = ["ab", "abcdefgh ", " \n\t a", "éü<|endoftext|> ", "'sre l ", "1234567890 ", "。你好　", "!?.%$ ", "\x00 é\U0001f600 a", "▁a "]
    out = ["".join(r.choices(r.choice(kinds), k=r.choice([5, 30, 300, 17_000, 40_000]))) for _ in range(150)]
    return [*out, "", " ", "a" * 60_000, " " * 60_000, "a   b", "a\n  b ", "a\n \n b", "<|endoftext|><|endoftext|>", "the same", "the same"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(_texts())] + [(None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, start int")


def test_ids_and_texts_equal_the_library(docs):
    library = Tokenizer.from_file(BYTE_BPE)
    for r in bpe.decode(bpe.encode(docs, BYTE_BPE), BYTE_BPE).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_results_of_a_large_batch_are_passed_on_in_parts():
    texts = pd.Series(["some words " * 10_000, None, "", "end"] * 20)
    parts = list(bpe._in_parts(iter([texts, texts[:0]]), lambda t: t or ""))
    assert pd.concat(parts).tolist() == [t or "" for t in texts]
    assert max(p.str.len().sum() for p in parts) < bpe.PASSED_ON + 110_000


def test_counts_equal_a_unigram_tokenizer(docs):
    pieces, unknown = token_counts.read_pieces(PIECES)
    library = Tokenizer(models.Unigram(pieces, unknown, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    for r in token_counts.count_tokens(docs, PIECES).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)


def test_counts_with_ties_and_unknown_characters():
    r = random.Random(5)
    for _ in range(60):
        pieces = [("<unk>", 0.0)] + [(p, float(-r.randint(1, 4))) for p in {"".join(r.choices("▁abc", k=r.randint(1, 4))) for _ in range(12)}]
        library = Tokenizer(models.Unigram(pieces, 0, byte_fallback=False))
        library.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
        ours = token_counts.UnigramCounter(pieces, 0)
        for _ in range(20):
            text = "".join(r.choices("abcde ", k=r.randint(0, 12)))
            assert ours.count(text) == len(library.encode(text, add_special_tokens=False).ids), (pieces, text)


def _check(pieces, ids_of, size):
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for doc, own in docs.items():
        ids, at = ids_of[doc], 0
        for p in sorted(own, key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= size and at & (at - 1) == 0  # full, or a power of two
    assert docs.keys() == ids_of.keys()


def test_each_token_is_packed_once_without_padding(docs):
    library = Tokenizer.from_file(BYTE_BPE)
    ids = {r.doc_id: [*library.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    _check(packing.pack_documents(docs.repartition(3), BYTE_BPE).collect(), ids, 2048)


def test_packing_balances_attention_cost():
    r = np.random.default_rng(2)
    lengths = r.integers(10, 900, 4000)
    cost = defaultdict(float)
    for _, _, n, seq, _ in packing.plan(lengths):
        cost[seq] += packing.LINEAR * n + n * n
    costs = np.array([c for c in cost.values() if c > packing.LINEAR * 2048])
    plain, room = [], 0
    for n in lengths:  # in the order they come
        if room < n:
            plain.append(0.0)
            room = 2048
        plain[-1] += packing.LINEAR * n + n * n
        room -= n
    assert costs.std() / costs.mean() < 0.7 * np.std(plain) / np.mean(plain)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none, BYTE_BPE).count() == 0
    assert token_counts.count_tokens(bpe.encode(none, BYTE_BPE), PIECES).count() == 0
