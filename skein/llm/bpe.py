"""Byte-level BPE encoding and decoding of whole texts by tree concatenation.

A long text is halved until its parts are short; the parts are encoded on their own and the halves
joined again, from the leaves up. A cut may fall inside a word, so every join re-encodes a window around
the cut and widens it until the tokens at both window edges agree with what the halves already had.
The ids equal those of a single pass over the whole text.

Ids are kept packed: a binary column of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from itertools import pairwise
from typing import Any

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that Unicode calls white space; the split pattern's \s means exactly these.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How the vocabulary's pre-tokenizer splits a text into words.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Longest text that is encoded in one go, in characters.
LEAF_CHARS = 16_384
#: First window around a join, in characters to each side; it doubles until both sides agree.
WINDOW_CHARS = 64
#: Leaves of one long text that are encoded at a time; the encoder runs outside Python's lock.
LEAF_THREADS = 2

#: Words whose ids a worker remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 200_000
#: Longer words are encoded each time.
REMEMBERED_CHARS = 64

#: Results pass on once they hold this many bytes or characters, however many rows came in at a time.
PASSED_ON = 1 << 20

_BREAK = regex.compile(rf"(?<=[^{SPACE}])(?=[{SPACE}])")
_LETTERS = regex.compile(r"\p{L}+")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if it can be shown, else one past 255."""
    shown = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class _Unsplittable(Exception):
    """White space meets white space at a blank, so that blanks alone don't show where words end."""


class _Words(dict):
    """Packed ids of words that follow a blank, encoded at their first use."""

    def __init__(self, core: tiktoken.Encoding, most: int):
        self._core, self._most = core, most

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Unsplittable
        ids = array("I", self._core.encode_ordinary(" " + word)).tobytes()
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= self._most:
                self.clear()
            self[word] = ids
        return ids


class ByteBpe:
    """Encodes and decodes with one vocabulary file; made once per Python worker."""

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self._core = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=self.special)
        self._words = _Words(self._core, remembered)
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._bytes = dict(zip(ranks.values(), ranks, strict=True)) | {i: t.encode() for t, i in self.special.items()}

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; a null text has none. A special token's string becomes its id."""
        if not text:
            return b""
        if self._specials is None or not any(t in text for t in self.special):
            return self._whole(text)
        parts = self._specials.split(text)
        return b"".join(
            np.uint32(self.special[p]).tobytes() if k % 2 else self._whole(p) for k, p in enumerate(parts) if p
        )

    def decode(self, packed: bytes | None) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        ids = np.frombuffer(packed or b"", "<u4").tolist()
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")

    def _whole(self, text: str) -> bytes:
        """Ids of a text without special tokens. The leaves of a long text are encoded in parallel."""
        if len(text) <= LEAF_CHARS:
            return self._leaf(text)
        cuts = [0, len(text)]
        while max(np.diff(cuts)) > LEAF_CHARS:
            cuts = [c for a, b in pairwise(cuts) for c in (a, (a + b) // 2)] + cuts[-1:]
        with ThreadPoolExecutor(LEAF_THREADS) as pool:
            parts = list(pool.map(lambda ab: self._leaf(text[ab[0] : ab[1]]), pairwise(cuts)))
        while len(parts) > 1:
            parts = [
                self._join(text, *cuts[k : k + 3], *parts[k : k + 2]) for k in range(0, len(parts), 2)
            ]
            cuts = cuts[::2]
        return parts[0]

    def _join(self, text: str, lo: int, cut: int, hi: int, left: bytes, right: bytes) -> bytes:
        """Ids of text[lo:hi] from those of its parts before and after the cut."""
        reach = WINDOW_CHARS
        while True:
            start, end = max(lo, cut - reach), min(hi, cut + reach)
            if start > lo:
                start = next((m.start() for m in _BREAK.finditer(text, start, cut)), None)
            if end < hi:
                end = next((m.start() for m in _BREAK.finditer(text, cut + 1, end + 1)), None)
            if start is not None and end is not None:
                before, after = self._leaf(text[start:cut]), self._leaf(text[cut:end])
                if left.endswith(before) and right.startswith(after):
                    return left[: len(left) - len(before)] + self._leaf(text[start:end]) + right[len(after) :]
            elif reach >= 4 * WINDOW_CHARS and (joined := self._join_letters(text, lo, cut, hi, reach, left, right)):
                return joined
            reach *= 2

    def _join_letters(self, text: str, lo: int, cut: int, hi: int, reach: int, left: bytes, right: bytes) -> bytes:
        """The same inside one unbroken run of letters, where windows can start and end at any token.

        Ids are right when every two neighbours are what their joined bytes encode to. The window's own
        ids are, and an edge token that stays as it was keeps the pair that it forms with the rest.
        """
        if cut - reach < lo or cut + reach > hi or not _LETTERS.fullmatch(text, cut - reach, cut + reach):
            return b""
        n = reach // 8  # tokens to each side
        head, tail = np.frombuffer(left, "<u4")[-n:].tolist(), np.frombuffer(right, "<u4")[:n].tolist()
        before, after = (b"".join(self._bytes[i] for i in ids) for ids in (head, tail))
        if len(before) > reach or len(after) > reach:  # it might hold more than letters of the run
            return b""
        ids = self._core._encode_single_piece(before + after)
        if ids[0] != head[0] or ids[-1] != tail[-1]:
            return b""
        return left[: -4 * n] + np.array(ids, "<u4").tobytes() + right[4 * n :]

    def _leaf(self, text: str) -> bytes:
        head, blank, tail = text.partition(" ")
        if blank:
            try:
                after = b"".join(map(self._words.__getitem__, tail.split(" ")))
                return array("I", self._core.encode_ordinary(head)).tobytes() + after
            except _Unsplittable:
                pass
        return array("I", self._core.encode_ordinary(text)).tobytes()


@lru_cache(maxsize=2)
def codec(path: str, remembered: int = REMEMBERED_WORDS) -> ByteBpe:
    return ByteBpe(path, remembered)


def _in_parts(batches: Iterator[pd.Series], convert: Callable[[Any], bytes | str]) -> Iterator[pd.Series]:
    """Convert each value, and pass results on in parts of bounded size."""
    for values in batches:
        done, held = [], 0
        for value in values:
            done.append(convert(value))
            held += len(done[-1])
            if held >= PASSED_ON:
                yield pd.Series(done, dtype=object)
                done, held = [], 0
        if done:
            yield pd.Series(done, dtype=object)


def encode(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the packed ids of each whole text. Null and empty texts get no ids; all other columns stay."""

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from _in_parts(batches, codec(tokenizer).encode)

    return df.withColumn(ids, packed(F.col(f"`{text}`")))


def decode(df: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of each row's packed ids, special tokens included. Null ids give an empty text."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from _in_parts(batches, codec(tokenizer).decode)

    return df.withColumn(text, texts(F.col(f"`{ids}`")))
