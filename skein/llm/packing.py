"""Packs tokenised documents into fixed-length training sequences with balanced attention cost.

A document's cost is estimated as ``LINEAR * n + n * n`` for a piece of n tokens: projections grow with the
length, attention with its square. Whole pieces go to sequences in descending length, each to the sequence
with the lowest cost so far that still has room. What fits nowhere whole is cut to fill the room that is
left, so a batch ends without padding: its sequences are full, but for a tail in powers of two.

Packing runs inside the tasks that tokenise. Each takes its documents in bounded batches, so nothing is
shuffled, no document list is gathered, and memory does not grow with the table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.bpe import codec

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Weight of the linear cost against the quadratic one, in tokens.
LINEAR = 1024
#: Sequences packed together; a batch is closed once it holds this many sequences' worth of tokens.
BATCH_SEQUENCES = 512
#: Words whose ids a worker remembers: more than elsewhere, as no texts are decoded beside it.
REMEMBERED_WORDS = 500_000

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def plan(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths: (document, start, length, sequence, offset) for each piece.

    Every token lies in exactly one piece, and every sequence is filled: to ``size``, or to a power of two for
    the rest. Documents without tokens get no piece.
    """
    total = int(lengths.sum())
    room = [size] * (total // size) + [1 << b for b in range(size.bit_length() - 1, -1, -1) if total % size >> b & 1]
    room = np.array(room, np.int64)
    filled, cost = np.zeros(len(room), np.int64), np.zeros(len(room), np.float64)
    pieces = []

    def put(doc: int, start: int, length: int, seq: int) -> None:
        pieces.append((doc, start, length, seq, int(filled[seq])))
        filled[seq] += length
        room[seq] -= length
        cost[seq] += LINEAR * length + length * length

    rest = []
    full = 0
    for doc, n in enumerate(lengths.tolist()):  # whole sequences of long documents need no choice
        start = 0
        while n - start >= size:
            put(doc, start, size, full)
            full += 1
            start += size
        if n > start:
            rest.append((n - start, doc, start))
    rest.sort(key=lambda x: (-x[0], x[1]))
    for n, doc, start in rest:
        while n:
            fits = np.where(room >= n, cost, np.inf)
            seq = int(fits.argmin())
            if np.isinf(fits[seq]):  # nowhere whole: fill up the sequence with the most room
                seq = int(room.argmax())
            take = min(n, int(room[seq]))
            put(doc, start, take, seq)
            start += take
            n -= take
    return pieces


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and pack all of them into sequences of ``size`` tokens.

    Returns one row per piece. A null or empty text is a document of the end token alone; rows with equal or
    null ids are packed as documents of their own. Other columns are dropped.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, first = codec(tokenizer, REMEMBERED_WORDS), TaskContext.get().partitionId() << 40
        end = np.uint32(end_id).tobytes()
        held: list[tuple[int | None, bytes]] = []
        tokens = 0

        def close() -> pd.DataFrame:
            nonlocal first
            pieces = plan(np.array([len(ids) // 4 for _, ids in held], np.int64), size)
            rows = [
                (held[d][0], start, n, zlib.crc32(memoryview(held[d][1])[4 * start : 4 * (start + n)]), len(held[d][1]) // 4, first + seq, at)
                for d, start, n, seq, at in pieces
            ]
            first += 1 + max(p[3] for p in pieces)
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            for key, t in zip(batch["doc_id"].array, batch["text"].array, strict=True):
                ids = own.encode(t) + end
                held.append((None if pd.isna(key) else int(key), ids))
                tokens += len(ids) // 4
                if tokens >= BATCH_SEQUENCES * size:
                    yield close()
                    held, tokens = [], 0
        if held:
            yield close()

    cols = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return cols.mapInPandas(packed, PIECES)
