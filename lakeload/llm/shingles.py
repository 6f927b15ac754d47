"""Word shingles of texts as 64-bit hashes, computed for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from lakeload.llm.common import in_chunks

WORDS_PER_SHINGLE = 5
# Odd 64-bit constants; arithmetic below is modulo 2**64.
_BASE, _MIX_1, _MIX_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_INVERSE_BASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BY_PLACE = np.array([pow(0xD6E8FEB86659FD93, i + 1, 1 << 64) for i in range(WORDS_PER_SHINGLE)], np.uint64)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_CHUNK_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


class BytePolynomial:
    """Hashes of any substrings of some bytes, from differences of prefix sums of a polynomial."""

    def __init__(self, data: np.ndarray):
        terms = (data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data))
        self.sums = np.r_[np.uint64(0), np.cumsum(terms, dtype=np.uint64)]
        self.shifts = _powers(_INVERSE_BASE, len(data))

    def of(self, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        return (self.sums[starts + size] - self.sums[starts]) * self.shifts[starts]


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word."""
    inside = np.r_[False, ~_IS_SPACE[data], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return starts, mixed(BytePolynomial(data).of(starts, ends - starts))


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """Each text's set of shingles: sorted distinct hashes of five words in a row.

    Letters A-Z are lower-cased and words are split at ASCII white space. A text of one
    to four words has its whole sequence as its only shingle; one without words, or
    null, has none.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    for a, b in in_chunks([len(x) + 1 for x in encoded], _CHUNK_BYTES):
        data = np.frombuffer(b"\n".join(encoded[a:b]) + b"\n", np.uint8)
        starts, words = _word_hashes(data)
        ends = np.searchsorted(starts, np.cumsum([len(x) + 1 for x in encoded[a:b]]))
        n = max(len(words) - WORDS_PER_SHINGLE + 1, 0)
        rolling = np.zeros(n, np.uint64)
        for i, factor in enumerate(_BY_PLACE):
            rolling += words[i : i + n] * factor
        rolling, first = mixed(rolling), 0
        for last in ends:
            if last - first >= WORDS_PER_SHINGLE:
                yield np.unique(rolling[first : last - WORDS_PER_SHINGLE + 1])
            elif last > first:
                few = words[first:last]
                yield mixed(np.atleast_1d((few * _BY_PLACE[: len(few)]).sum(dtype=np.uint64) + np.uint64(len(few))))
            else:
                yield np.empty(0, np.uint64)
            first = last
