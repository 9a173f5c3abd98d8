"""Word shingles of whole texts as 64-bit hashes, computed with numpy inside tasks.

Words are runs of anything but ASCII white space, A-Z lower-cased.  A shingle is
``width`` consecutive words; a text with fewer words is one shingle, a text without words
has none.  Hashes are 64 bits wide, so two different shingles of a billion collide with a
chance of about 3 in 100.
"""

from __future__ import annotations

import numpy as np

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept and extended as longer texts come."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 15), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct shingle hashes (uint64) of one text."""
    joined = b" ".join((text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split())
    if not joined:
        return np.empty(0, np.uint64)
    data = np.frombuffer(joined, np.uint8)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=total[1:])
    gaps = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(data)]))
    if len(starts) > width:
        starts, ends = starts[:len(starts) - width + 1], ends[width - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    return np.unique(mix((total[ends] - total[starts]) * _powers_of(_INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64)))
