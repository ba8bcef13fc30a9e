"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import hashlib

import numpy as np

#: Words of a shingle.
WORDS = 5

_U = np.uint64
_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
_PLACE = _rng.integers(0, 1 << 63, WORDS, dtype=np.uint64) * _U(2) + _U(1)
_BASE = _U(0x9E3779B97F4A7C15)
#: Letters A-Z in lower case; white space becomes 0.
_LOWER = np.array([0 if b in (32, 9, 10, 11, 12, 13) else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_LOWER[0] = 255  # a NUL belongs to words; UTF-8 has no byte 255


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def _word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words begin (one more entry at the end)."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    data = _LOWER[np.frombuffer(b"\n".join([*raw, b""]) or b"\n", np.uint8)]
    inside = np.concatenate(([False], data != 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    limits = np.cumsum([0, *(len(r) + 1 for r in raw)])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(limits), np.int64)
    lengths = ends - starts
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    place = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    terms = _BYTE[data[data != 0]] * powers[place]
    hashes = _mix(np.add.reduceat(terms, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))
    return hashes, np.searchsorted(starts, limits)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted.

    A text of fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    words, first = _word_hashes(texts)
    n = len(words)
    rolled = np.zeros(max(0, n - WORDS + 1), np.uint64)
    for k in range(WORDS):
        rolled += words[k:k + len(rolled)] * _PLACE[k]
    rolled = _mix(rolled)
    out = []
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
        if hi - lo >= WORDS:
            out.append(np.unique(rolled[lo:hi - WORDS + 1]))
        elif hi > lo:
            out.append(_mix((words[lo:hi] * _PLACE[:hi - lo]).sum(keepdims=True, dtype=np.uint64) ^ _U(hi - lo)))
        else:
            out.append(words[:0])
    return out


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit fingerprint of a whole set; equal sets have equal ones."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)
