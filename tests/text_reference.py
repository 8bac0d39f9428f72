"""Plain-Python statements of the text rules, used as brute-force references in tests."""

from __future__ import annotations

import math
import re
from collections import Counter

PIECE = re.compile(r"(?:[A-Za-z0-9]|(?<=[0-9])\.(?=[0-9]))+|.", re.S)
ALNUM = re.compile(r"[A-Za-z0-9]")


def usable_terms(terms):
    return {t for t in terms if t and not ALNUM.search(t)}


def segment(text: str, terms: set[str]) -> list[str]:
    pieces = PIECE.findall(text)
    longest = max((len(t) for t in terms), default=0)
    found, covered = [], set()
    for i, p in enumerate(pieces):
        if ALNUM.match(p):
            found.append((i, 1, p))
            continue
        for ln in range(1, longest + 1):
            if i + ln > len(pieces) or ALNUM.match(pieces[i + ln - 1]):
                break
            s = "".join(pieces[i:i + ln])
            if s in terms:
                found.append((i, ln, s))
                covered.update(range(i, i + ln))
    for i, p in enumerate(pieces):
        if not ALNUM.match(p) and not p.isspace() and i not in covered:
            found.append((i, 1, p))
    return [s for _, _, s in sorted(found)]


NUMBER = re.compile(r"^[0-9]+(\.[0-9]+)?")


def tag_units(tokens, units):
    out = []
    for t in tokens:
        rest = NUMBER.sub("", t, count=1)
        if rest == "":
            continue
        out.append("_QUAN_" + rest if rest in units else t)
    return out


def tag_med(tokens, med):
    out = []
    for t in tokens:
        out.append(t)
        if t in med:
            out.append("_MED_")
    return out


def prepare(title, brand, lexicon_rows):
    terms = usable_terms({t for t, _ in lexicon_rows})
    units = {t for t, g in lexicon_rows if g == "unit"}
    med = {t for t, g in lexicon_rows if g == "med"}
    stop = {t.lower() for t, g in lexicon_rows if g == "stop"} | {"none", "null", " ", "\t"}
    toks = tag_med(tag_units(segment(title, terms), units), med)
    words = [w for w in (brand or "").split(" ") if w]
    return [t for t in words + toks if t.lower() not in stop]


def tfidf(docs: dict):
    n = len(docs)
    df = Counter(t for toks in docs.values() for t in set(toks))
    return {(k, t): c * math.log((n + 1) / (df[t] + 1)) for k, toks in docs.items() for t, c in Counter(toks).items()}


def murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2 = 0xCC9E2D51, 0x1B873593

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF

    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    for j, b in enumerate(data[n:]):
        k |= b << (8 * j)
    if len(data) > n:
        h ^= rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def chi_square(docs: dict, labels: dict):
    n = len(docs)
    sizes = Counter(labels.values())
    terms = {t for toks in docs.values() for t in toks}
    out = {}
    for t in terms:
        a = Counter(labels[k] for k, toks in docs.items() if t in toks)
        dft = sum(a.values())
        chi = 0.0
        for c, nc in sizes.items():
            for obs, exp in ((a[c], nc * dft / n), (nc - a[c], nc * (n - dft) / n)):
                if exp > 0:
                    chi += (obs - exp) ** 2 / exp
        out[t] = chi
    return out
