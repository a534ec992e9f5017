"""Words and character runs of many texts at once, as NumPy arrays of 64-bit hashes.

An Arrow string column is one buffer of UTF-8 bytes.  Here it is cut into words
and hashed by whole-array steps, without a Python object for each word.  The
hash is a polynomial over a table of random 64-bit values, then mixed, so equal
words have equal hashes everywhere and different ones practically never do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Bytes hashed in one step; a longer word makes its own step longer.
STEP = 1 << 19

SPACES = b" \t\n\x0b\x0c\r"
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


UP, DOWN = powers(BASE, STEP + 1), powers(BASE_INVERSE, STEP + 1)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A random-looking one-to-one map of unsigned 64-bit values; another one for each seed."""
    x = x + np.uint64((seed * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of consecutive texts: those of text i are ``offsets[i]`` to ``offsets[i + 1]``.

    ``starts`` and ``ends`` are the words' places in ``data``, ``texts`` those of the texts.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array without nulls, and each text's place in them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    places = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[places[0] : places[-1]]
    return data, places - places[0]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """A hash of each run of bytes; runs are in order and don't overlap. With ``lower``, A-Z count as a-z."""
    values = BYTE_VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + STEP, "right")))
        n = ends[to - 1] - low
        up, down = (UP, DOWN) if n <= STEP else (powers(BASE, n + 1), powers(BASE_INVERSE, n + 1))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[low : low + n]] * up[:n], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return mix(hashes)


def words(texts: pa.Array, separators: bytes = SPACES, lower: bool = True) -> Words:
    """Words of each text: its longest runs of bytes outside ``separators``.

    With ``lower``, A-Z count as a-z.  ``texts`` holds no nulls.
    """
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    data, places = buffers(texts)
    within = inside[data]
    firsts = places[:-1][places[:-1] < places[1:]]
    begins, finishes = within.copy(), within.copy()
    begins[1:] &= ~within[:-1]
    begins[firsts] = within[firsts]
    finishes[:-1] &= ~within[1:]
    finishes[firsts[1:] - 1] = within[firsts[1:] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(run_hashes(data, starts, ends, lower), np.searchsorted(starts, places), starts, ends, places)


def in_slices(texts: pa.Array, size: int = 1 << 22) -> Iterator[tuple[int, pa.Array]]:
    """(first row, slice) pieces of about ``size`` bytes, of whole texts."""
    _, places = buffers(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(places, places[at] + size, "right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a string array without nulls, and each text's place in them."""
    rows = texts.to_pylist()
    places = np.concatenate([[0], np.cumsum(np.fromiter(map(len, rows), np.int64, len(rows)))])
    return np.frombuffer("".join(rows).encode("utf-32-le", "surrogatepass"), np.uint32), places


def character_runs(codes: np.ndarray, places: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``n`` characters, with its text's number; shorter texts have none."""
    count = max(0, len(codes) - n + 1)
    values = mix(codes.astype(np.uint64))
    hashes = np.zeros(count, np.uint64)
    for j in range(n):
        hashes *= np.uint64(BASE)
        hashes += values[j : j + count]
    owner = np.repeat(np.arange(len(places) - 1), np.diff(places))
    inside = owner[:count] == owner[n - 1 :]
    return mix(hashes[inside]), owner[:count][inside]
