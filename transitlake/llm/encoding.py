"""Token ids of whole texts from a tokenizer file, remembering the pieces met before.

Byte-pair encoding dominates the cost of tokenising, and most of a corpus repeats
itself.  No token of the supported tokenizers begins before and ends after

- a space that follows a character other than white space, or
- the place between an unaccented letter and a digit or punctuation mark.

Texts are cut there, each different piece is encoded once by the library, and
the ids of the pieces are joined.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from transitlake.llm.text_arrays import SPACES, buffers, in_slices, ranges, run_hashes

#: Special tokens, and wide white space before a space: texts with these stay whole.
UNCUT = r"<\||[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] "
#: Pieces remembered by one Python worker, in two generations of half as many.
REMEMBERED = 600_000

CODES = np.arange(256)
LETTER = ((CODES | 32) >= 97) & ((CODES | 32) <= 122) & (CODES < 128)
MARK = (CODES > 32) & (CODES < 127) & ~LETTER
SPACE = np.isin(CODES, [*SPACES, 28, 29, 30, 31])


class Encoder:
    """Encodes texts by a ``tokenizers`` file, without added special tokens or truncation."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        normalizer = self.tokenizer.normalizer
        self.lower = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.recent: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}

    def library(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text, from the library itself."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return [b"".join([i.to_bytes(4, "little") for i in x]) for x in ids]

    def pieces(self, hashes: list[int], text_of) -> list[bytes]:
        """Ids of each different piece; ``text_of(i)`` gives the text of the i-th."""
        out = list(map(self.recent.get, hashes))
        missing = [i for i, x in enumerate(out) if x is None]
        older = [self.older.get(hashes[i]) for i in missing]
        new = [i for i, x in zip(missing, older) if x is None]
        found = iter(self.library([text_of(i) for i in new]))
        if len(self.recent) + len(missing) > REMEMBERED // 2:
            self.older, self.recent = self.recent, {}
        for i, x in zip(missing, older):
            out[i] = self.recent[hashes[i]] = next(found) if x is None else x
        return out

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For slices of ``texts`` in order: all their ids, and where each text's begin and end."""
        for _, part in in_slices(texts, 1 << 21):
            data, places = buffers(part)
            cuts = np.zeros(len(data) + 1, bool)
            before, here = data[:-1], data[1:]
            cuts[1:-1] = (here == 32) & ~SPACE[before] | LETTER[before] & MARK[here]
            for i in np.flatnonzero(pc.match_substring_regex(part, UNCUT).to_numpy(zero_copy_only=False)):
                cuts[places[i] : places[i + 1]] = False
            cuts[places] = True
            cuts[-1] = False
            starts = np.flatnonzero(cuts)
            ends = np.append(starts[1:], len(data))[: len(starts)]
            codes, different = pd.factorize(run_hashes(data, starts, ends, self.lower))
            first = np.empty(len(different), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            view, a, b = memoryview(data), starts[first].tolist(), ends[first].tolist()
            ids = self.pieces(different.tolist(), lambda i: str(view[a[i] : b[i]], "utf-8"))
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            begin, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(ids), "<u4")
            upto = np.concatenate([[0], np.cumsum(sizes[codes])])
            yield flat[ranges(begin[codes], sizes[codes])], upto[np.searchsorted(starts, places)]


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this Python worker, kept between tasks."""
    return Encoder(path)
