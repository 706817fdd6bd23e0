"""Word and shingle hashes of a text as numpy arrays, for code that runs in Python tasks."""

from __future__ import annotations

import numpy as np

from meterlake.llm.words import SHINGLE_WORDS

# Every byte stands for a random 64-bit number; a span's hash is its polynomial in BASE.
BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
# A-Z become a-z and every ASCII white space a blank.
PLAIN = bytes(32 if bytes([b]).isspace() else b for b in bytes(range(256)).lower())
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def powers(n: int) -> list[np.ndarray]:
    """BASE and its inverse to the powers 0 to n - 1, modulo 2^64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return [p[:n] for p in _powers]


def run_hashes(text: str | None, size: int = 1) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in text order.

    Words lie between ASCII white space, A-Z count as a-z.  A text of fewer words
    is one run; an empty one has none.
    """
    data = (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).strip()
    if b"  " in data:
        data = b" ".join(data.split())
    if not data:
        return np.empty(0, np.uint64)
    flat = np.frombuffer(data, np.uint8)
    gaps = np.flatnonzero(flat == 32)
    more = min(size - 1, len(gaps))
    starts = np.append(0, gaps + 1)[: len(gaps) + 1 - more]
    ends = np.append(gaps, len(flat))[more:]
    up, down = powers(len(flat))
    sums = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(BYTES[flat] * up, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def distinct(numbers: np.ndarray) -> np.ndarray:
    """The distinct numbers in order; by sorting, several times faster on short arrays than numpy's unique."""
    numbers = np.sort(numbers)
    return numbers[np.append(True, numbers[1:] != numbers[:-1])[: len(numbers)]]


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles."""
    return distinct(run_hashes(text, size))
