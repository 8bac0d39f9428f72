"""Counts unigram-tokenizer tokens without building them.

An Aho-Corasick automaton finds every vocabulary piece in a word in one pass. Dynamic programming then
carries, for each end position, only the best score and how many tokens reach it. Ties go as in the
tokenizer itself: pieces are tried by start position, and only a strictly better score replaces what is there.
A character no piece covers scores ten below the worst piece; a run of such characters is one unknown token,
or one token per byte where the vocabulary has all byte pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a space at the start of each word.
MARK = "▁"
UNKNOWN_PENALTY = 10.0
#: Words whose counts a worker remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 500_000
#: Longer words are counted each time.
REMEMBERED_CHARS = 64


def read_pieces(path: str) -> tuple[list[tuple[str, float]], int]:
    """Pieces with their scores, in id order, and the id of the unknown piece, from a piece-model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())], model.unk_id()


class UnigramCounter:
    """Counts the tokens of texts under one vocabulary of (piece, score) pairs."""

    def __init__(self, pieces: list[tuple[str, float]], unknown: int):
        self._matches = ahocorasick.Automaton()
        for piece, score in pieces:  # of equal pieces the last counts, as in the tokenizer
            if piece:
                self._matches.add_word(piece, (len(piece), score))
        self._matches.make_automaton()
        known = {p for p, _ in pieces}
        self._by_byte = all(f"<0x{b:02X}>" in known for b in range(256))
        self._unknown_score = min(s for _, s in pieces) - UNKNOWN_PENALTY
        self._unknown_piece = pieces[unknown][0]
        self._seen: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; each space starts a new word. Null and empty texts have none."""
        if not text:
            return 0
        seen, total = self._seen, 0
        words = text.replace(MARK, " ").split(" ")
        if text[0] in (" ", MARK):
            words = words[1:]
        for w in words:
            n = seen.get(w)
            if n is None:
                n = self._word(MARK + w)
                if len(w) <= REMEMBERED_CHARS:
                    if len(seen) >= REMEMBERED_WORDS:
                        seen.clear()
                    seen[w] = n
            total += n
        return total

    def _word(self, word: str) -> int:
        size = len(word)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        for last, (length, score) in self._matches.iter(word):
            ends[last - length + 1].append((length, score))
        best: list[float | None] = [None] * (size + 1)
        count, unknown = [0] * (size + 1), [0] * (size + 1)  # unknown: characters of the open unknown run
        best[0] = 0.0
        for start in range(size):
            here, single = best[start], False
            for length, score in sorted(ends[start]):
                end, new = start + length, here + score
                if best[end] is None or new > best[end]:
                    best[end], count[end], unknown[end] = new, count[start] + 1, 0
                single = single or length == 1
            if not single:
                end, new = start + 1, here + self._unknown_score
                if best[end] is None or new > best[end]:
                    more = len(word[start].encode()) if self._by_byte else int(not unknown[start])
                    best[end], count[end], unknown[end] = new, count[start] + more, unknown[start] + 1
        return count[size]


@lru_cache(maxsize=2)
def counter(path: str) -> UnigramCounter:
    return UnigramCounter(*read_pieces(path))


def count_tokens(df: DataFrame, pieces: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add how many tokens each whole text has under the piece file's scores. All other columns stay."""

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = counter(pieces)
        for texts in batches:
            yield pd.Series([own.count(t) for t in texts], dtype="int64")

    return df.withColumn(into, counts(F.col(f"`{text}`")))
