"""Word and shingle fingerprints of whole texts, computed with numpy.

A word is a run of bytes other than space and the controls 0x09 to 0x0D; texts are UTF-8. Every word
gets a 64-bit polynomial hash read off one running sum over the text, so the cost is a few array
passes however many words there are. Texts are hashed in pieces cut at white space, which bounds the
working memory for very long ones.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"
PIECE_BYTES = 1 << 20

_GAP = re.compile(rb"[\x20\x09-\x0D]")
_IS_GAP = np.zeros(256, bool)
_IS_GAP[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=4)
def powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Words(NamedTuple):
    """Byte offsets and hashes of the words of one text, in order."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    prefixes: dict[int, np.ndarray]


def _hash_piece(data: bytes, prefix_bytes: tuple[int, ...]) -> Words:
    codes = np.frombuffer(data, np.uint8)
    gap = np.ones(len(codes) + 2, bool)
    gap[1:-1] = _IS_GAP[codes]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    start, end = edges[::2], edges[1::2]
    size = max(PIECE_BYTES, 1 << (len(codes)).bit_length())
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[codes] * powers(size, BASE)[: len(codes)], out=sums[1:])
    unshift = powers(size, pow(BASE, -1, 2**64))[start]
    prefixes = {k: mix((sums[np.minimum(start + k, end)] - sums[start]) * unshift) for k in prefix_bytes}
    return Words(start, end, mix((sums[end] - sums[start]) * unshift), prefixes)


def words(text: bytes, prefix_bytes: tuple[int, ...] = ()) -> Words:
    """Words of ``text``; ``prefix_bytes`` asks also for hashes of each word's first bytes."""
    if len(text) <= PIECE_BYTES:
        return _hash_piece(text, prefix_bytes)
    parts, at = [], 0
    while at < len(text):
        cut = _GAP.search(text, at + PIECE_BYTES)
        stop = cut.end() if cut else len(text)
        part = _hash_piece(text[at:stop], prefix_bytes)
        parts.append(part._replace(start=part.start + at, end=part.end + at))
        at = stop
    joined = [np.concatenate([p[i] for p in parts]) for i in range(3)]
    return Words(*joined, {k: np.concatenate([p.prefixes[k] for p in parts]) for k in prefix_bytes})


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every window of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _SHINGLE_BASE
        out += hashes[k : k + n]
    return mix(out)


def shingles(text: bytes | None, size: int = 5) -> np.ndarray:
    """Hashes of the windows of ``size`` words of a text, in order, with A-Z lower-cased.

    A text with fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    found = words((text or b"").lower()).hash
    if len(found) >= size:
        return runs(found, size)
    return runs(np.append(found, np.uint64(len(found))), len(found) + 1) if len(found) else found
