"""Token ids of whole texts from a SentencePiece merge model, and the texts back from the ids.

A merge model joins neighbouring symbols, best score first, until no two form a piece.
The result is the one row of pieces in which every two neighbours are compatible: merging
their joined text anew gives the same two.  So it can be searched from left to right.
An Aho-Corasick automaton gives the pieces that begin at each character; the longest that
is compatible with the piece before it is taken, and where none is, the search steps back
and marks the place in a bitfield, so that no place fails twice.

Texts are cut where no piece of the vocabulary could span two characters, which leaves
word-like units.  Each different unit is searched once and remembered.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from transitlake.llm.tables import whole_text
from transitlake.llm.text_arrays import buffers, in_slices, mix, ranges, run_hashes

#: How the vocabulary writes a space.
SPACE = "▁"
#: Units remembered by one Python worker, in two generations of half as many.
REMEMBERED = 600_000
#: Longer units, in bytes, hardly repeat and aren't remembered.
REMEMBERED_BYTES = 64
#: Pairs of pieces remembered by one Python worker, as a power of two.
PAIR_BITS = 20
NEVER = float("inf")


class PieceModel:
    """A SentencePiece merge model with byte fallback, whose texts aren't normalised but for spaces."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        if model.normalize("Ａ  a ") != f"{SPACE}Ａ{SPACE}{SPACE}a{SPACE}":
            raise ValueError(f"{path} changes texts before encoding them")
        size = model.get_piece_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "<u4")
        plain = [
            i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        ]
        self.texts = {i: model.id_to_piece(i).replace(SPACE, " ") for i in plain}
        self.scores = {self.texts[i]: -model.get_score(i) for i in plain}
        # Two numbers after the ids stand for a character outside the vocabulary, and for no piece.
        self.unknown, self.none = size, size + 1
        self.lengths, self.shorter = np.zeros(size + 2, np.int64), np.full(size + 2, self.none)
        self.lengths[self.unknown] = 1
        ids = {text: i for i, text in self.texts.items()}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.joined = np.zeros((256, 256), bool)
        for i, text in self.texts.items():
            # Backwards, so that a match's end is where the piece begins, longest piece first.
            self.automaton.add_word(text[::-1], i)
            self.lengths[i] = len(text)
            self.shorter[i] = next((ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in ids), self.none)
            for a, b in zip(text, text[1:]):
                self.joined[a.encode()[-1], b.encode()[0]] = True
        self.automaton.make_automaton()
        surface = [b""] * size
        for i, text in self.texts.items():
            surface[i] = text.encode()
        for b, i in enumerate(self.byte_ids):
            surface[i] = bytes([b])
        self.sizes = np.array([len(x) for x in surface])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.recent: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}
        self.pair_keys, self.pairs = np.full(1 << PAIR_BITS, -1), np.zeros(1 << PAIR_BITS, bool)

    def merged(self, text: str) -> list[str]:
        """Merges the characters of a short text: the best score first, the leftmost of equal ones."""
        symbols, scores = list(text), self.scores
        joined = [scores.get(a + b, NEVER) for a, b in zip(symbols, symbols[1:])]
        while joined and (best := min(joined)) != NEVER:
            i = joined.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del joined[i]
            for j in (i - 1, i):
                if 0 <= j < len(joined):
                    joined[j] = scores.get(symbols[j] + symbols[j + 1], NEVER)
        return symbols

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of pieces stay apart when their joined text is merged anew."""
        keys = a << 32 | b
        slots = (mix(keys.astype(np.uint64)) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        missing = np.flatnonzero(self.pair_keys[slots] != keys)
        out = self.pairs[slots]
        if len(missing):
            different, places, codes = np.unique(keys[missing], return_index=True, return_inverse=True)
            texts = [(self.texts[x >> 32], self.texts[x & 0xFFFFFFFF]) for x in different.tolist()]
            found = np.array([len(x := self.merged(one + other)) == 2 and x[0] == one for one, other in texts])
            slots = slots[missing[places]]
            self.pair_keys[slots] = different
            # Of pairs that fall on one slot, the last stays.
            self.pairs[slots] = found
            out[missing] = found[codes]
        return out

    def unit_ids(self, units: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each unit; characters outside the vocabulary give their bytes.

        All units are searched side by side.  Each has its own stretch of one long text,
        so the way that led to a place is kept in arrays over that text.
        """
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        ends = np.cumsum(sizes + 1) - 1
        # No piece holds the character between the units.
        text = "\0".join(units) + "\0"
        matches = np.fromiter(chain.from_iterable(self.automaton.iter(text[::-1])), np.int64).reshape(-1, 2)[::-1]
        longest = np.full(len(text), self.unknown)
        # The last one written for a place is the longest.
        longest[len(text) - 1 - matches[:, 0]] = matches[:, 1]

        failed = np.zeros(len(text) + 1, bool)
        # The piece taken at each place, and where the piece before it begins, -1 for none.
        taken, came = np.full(len(text), self.unknown), np.full(len(text) + 1, -1)
        at, last = ends - sizes, ends
        option = longest[at]
        while len(at):
            to = at + self.lengths[option]
            before = np.where(came[at] < 0, self.unknown, taken[came[at]])
            fits = (option != self.none) & ~failed[to]
            tested = np.flatnonzero(fits & (option < self.unknown) & (before < self.unknown))
            fits[tested] = self.compatible(before[tested], option[tested])
            taken[at[fits]], came[to[fits]] = option[fits], at[fits]
            shorter = self.shorter[option]
            # Where no piece is left, the place has failed, and the piece before it gives way to a shorter one.
            back = ~fits & (shorter == self.none)
            failed[at[back]] = True
            at = np.where(fits, to, np.where(back, came[at], at))
            option = np.where(fits, longest[np.minimum(at, last)], np.where(back, self.shorter[taken[at]], shorter))
            going = at < last
            at, last, option = at[going], last[going], option[going]

        at, unit, path = ends - sizes, np.arange(len(units)), [(np.zeros(0, np.int64),) * 2]
        while len(unit):
            path.append((unit, at))
            at = at + self.lengths[taken[at]]
            going = at < ends[unit]
            unit, at = unit[going], at[going]
        owners, at = map(np.concatenate, zip(*path))
        order = np.argsort(at)
        owners, at = owners[order], at[order]
        ids = taken[at].astype("<u4")
        unknown = ids == self.unknown
        if unknown.any():
            found = [text[i].encode() for i in at[unknown].tolist()]
            widths = np.ones(len(ids), np.int64)
            widths[unknown] = list(map(len, found))
            ids, owners, unknown = (np.repeat(x, widths) for x in (ids, owners, unknown))
            ids[unknown] = self.byte_ids[np.frombuffer(b"".join(found), np.uint8)]
        places = (np.searchsorted(owners, np.arange(len(units) + 1)) * 4).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(places, places[1:])]

    def remembered(self, keys: list[int], data: memoryview, starts: list[int], ends: list[int]) -> list[bytes]:
        """Ids of different units of ``data``, searching those that aren't remembered."""
        out = list(map(self.recent.get, keys))
        missing = [i for i, x in enumerate(out) if x is None]
        older = [self.older.get(keys[i]) for i in missing]
        new = [i for i, x in zip(missing, older) if x is None]
        found = iter(self.unit_ids([str(data[starts[i] : ends[i]], "utf-8") for i in new]))
        if len(self.recent) + len(missing) > REMEMBERED // 2:
            self.older, self.recent = self.recent, {}
        for i, x in zip(missing, older):
            out[i] = next(found) if x is None else x
            if ends[i] - starts[i] <= REMEMBERED_BYTES:
                self.recent[keys[i]] = out[i]
        return out

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For slices of ``texts`` in order: all their ids, and where each text's begin and end."""
        texts = pc.replace_substring(texts, SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))
        for _, part in in_slices(texts, 1 << 20):
            data, places = buffers(part)
            cuts = np.zeros(len(data) + 1, bool)
            # A character never begins with a byte from 128 to 191.
            cuts[1:-1] = ~self.joined[data[:-1], data[1:]] & (data[1:] & 0xC0 != 0x80)
            cuts[places] = True
            cuts[-1] = False
            starts = np.flatnonzero(cuts)
            ends = np.append(starts[1:], len(data))[: len(starts)]
            codes, different = pd.factorize(run_hashes(data, starts, ends, lower=False))
            first = np.empty(len(different), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            ids = self.remembered(different.tolist(), memoryview(data), starts[first].tolist(), ends[first].tolist())
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            begin, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(ids), "<u4")
            upto = np.concatenate([[0], np.cumsum(sizes[codes])])
            yield flat[ranges(begin[codes], sizes[codes])], upto[np.searchsorted(starts, places)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a row of ids. The space put before each text goes; begin and end ids have no text."""
        return self.surface[ranges(self.places[ids], self.sizes[ids])].tobytes().decode("utf-8", "replace").removeprefix(" ")


@functools.lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """The model of this Python worker, kept between tasks."""
    return PieceModel(path)


def piece_ids(text: str | Column, model: str) -> Column:
    """The ids of a text, with begin and end ids, as little-endian unsigned 32-bit numbers.

    ``model`` is a SentencePiece file that every executor can read: a merge model with
    byte fallback and without normalisation.  Null counts as the empty text, which has the
    begin and end ids alone.
    """

    def encode(texts: pa.Array) -> pa.Array:
        pieces, out = piece_model(model), []
        begin, end = (np.array([x], "<u4").tobytes() for x in (pieces.begin, pieces.end))
        for ids, places in pieces.encode(texts):
            data = memoryview(ids.tobytes())
            out += [b"".join([begin, data[4 * a : 4 * b], end]) for a, b in zip(places, places[1:])]
        return pa.array(out, pa.binary())

    return F.arrow_udf(encode, "binary")(whole_text(text))


def piece_text(ids: str | Column, model: str) -> Column:
    """The text that a column from ``piece_ids`` stands for; null stays null."""

    def decode(rows: pa.Array) -> pa.Array:
        pieces = piece_model(model)
        texts = (x if x is None else pieces.decode(np.frombuffer(x, "<u4")) for x in rows.to_pylist())
        return pa.array(texts, pa.string())

    return F.arrow_udf(decode, "string")(ids)


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document's number of ids, and digests of its ids and of the text decoded from them."""
    model = model or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    encoded = documents.select("doc_id", piece_ids("text", model).alias("ids"))
    decoded = encoded.withColumn("decoded", piece_text("ids", model))
    return decoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
