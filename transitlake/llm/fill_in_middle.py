"""Fill-in-the-middle training texts: prefix, middle and suffix of a document in another order.

The cuts fall after random numbers of units (characters or words), so the units of each
text have to be counted and the place of some of them found.  Texts are cut into chunks
where a rolling hash of the last bytes says so, hence equal passages give equal chunks
wherever they stand.  A chunk is counted once: its summary, kept with its content, is the
number of units that begin inside it.  Whether one begins with its first byte depends on the byte
before, so that is added where chunks meet.  Sums of these counts lead to the one chunk
that a cut lies in, and only this chunk is looked at again.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.tables import whole_text
from transitlake.llm.text_arrays import BASE, BYTE_VALUES, SPACES, buffers, in_slices, mix, ranges, run_hashes

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
#: A chunk ends where the hash of its last 16 bytes falls below this share of the range: every 512 bytes or so.
WINDOW, CHUNK_SHARE = 16, 1 / 512
#: Bytes of chunks remembered by one Python worker, in two generations of half as many.
REMEMBERED_BYTES = 1 << 26

BYTES = np.arange(256)
#: Whether a unit begins with a byte (column) that follows another (row). Words keep the white space behind them.
BEGINS = {
    "character": np.tile(BYTES & 0xC0 != 0x80, (256, 1)),
    "word": np.isin(BYTES, list(SPACES))[:, None] & ~np.isin(BYTES, list(SPACES)),
}


def chunk_starts(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Where the chunks of consecutive texts begin; no chunk spans two texts, and empty texts have none."""
    hashes = BYTE_VALUES[data]
    factor, width = BASE, 1
    while width < WINDOW:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor, width = factor * factor % (1 << 64), width * 2
    cuts = np.zeros(len(data) + 1, bool)
    # The window of a cut lies wholly before it, and in one text.
    cuts[WINDOW : WINDOW + len(hashes)] = mix(hashes) < np.uint64(CHUNK_SHARE * 2**64)
    heads = ranges(places[:-1], np.minimum(np.diff(places), WINDOW))
    cuts[heads] = False
    cuts[places] = True
    cuts[-1] = False
    return np.flatnonzero(cuts)


class UnitCounter:
    """Counts the units of texts by their chunks, remembering chunks met before."""

    def __init__(self, unit: str):
        self.begins = BEGINS[unit]
        self.recent: dict[int, tuple[bytes, int]] = {}
        self.older: dict[int, tuple[bytes, int]] = {}
        self.size = 0

    def inner_begins(self, data: np.ndarray) -> np.ndarray:
        """Places after the first where a unit begins."""
        return np.flatnonzero(self.begins[data[:-1], data[1:]]) + 1

    def inner_count(self, key: int, data: np.ndarray) -> int:
        """How many units begin inside a chunk; a remembered count holds for the same content only."""
        content = data.tobytes()
        found = self.recent.get(key) or self.older.get(key)
        if found is None or found[0] != content:
            found = content, len(self.inner_begins(data))
        if key not in self.recent:
            self.size += len(content)
            if self.size > REMEMBERED_BYTES // 2:
                self.older, self.recent, self.size = self.recent, {}, len(content)
            self.recent[key] = found
        return found[1]

    def texts(self, texts: pa.Array) -> Iterator[CountedText]:
        """Each text with the places and counts of its chunks."""
        for _, part in in_slices(texts, 1 << 20):
            data, places = buffers(part)
            starts = chunk_starts(data, places)
            ends = np.append(starts[1:], len(data))[: len(starts)]
            keys = run_hashes(data, starts, ends, lower=False).tolist()
            inner = [self.inner_count(k, data[a:b]) for k, a, b in zip(keys, starts.tolist(), ends.tolist())]
            # Before its first byte, a text counts as white space.
            before = np.where(np.isin(starts, places), SPACES[0], data[starts - 1]) if len(starts) else starts
            first = self.begins[before, data[starts]]
            chunks = np.searchsorted(starts, places)
            for a, b, i, j in zip(places, places[1:], chunks, chunks[1:]):
                upto = np.concatenate([[0], np.cumsum(np.array(inner[i:j], np.int64) + first[i:j])])
                yield CountedText(self, data[a:b], starts[i:j] - a, first[i:j], upto)


class CountedText:
    """A text's bytes, its chunks' places, whether a unit begins with each, and the units before each and in all."""

    def __init__(self, counter: UnitCounter, data: np.ndarray, starts: np.ndarray, first: np.ndarray, upto: np.ndarray):
        self.counter, self.data, self.starts, self.first, self.upto = counter, data, starts, first, upto
        self.units = int(upto[-1])

    def place(self, units: int) -> int:
        """The byte where the text's first ``units`` units end."""
        if not 0 < units < self.units:
            return len(self.data) if units else 0
        chunk = int(np.searchsorted(self.upto, units, "right")) - 1
        start, rank = int(self.starts[chunk]), units - int(self.upto[chunk])
        if self.first[chunk]:
            if not rank:
                return start
            rank -= 1
        end = self.starts[chunk + 1] if chunk + 1 < len(self.starts) else len(self.data)
        return start + int(self.counter.inner_begins(self.data[start:end])[rank])


@functools.lru_cache(maxsize=1)
def unit_counter(unit: str) -> UnitCounter:
    """The counter of this Python worker, kept between tasks."""
    return UnitCounter(unit)


def draws(seed: int, key: str) -> list[int]:
    """Four random numbers below 2**32 that depend on the seed and the document's key alone."""
    digits = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return [int.from_bytes(digits[i : i + 4], "big") for i in range(0, 16, 4)]


def fill_in_middle(
    text: str | Column,
    key: str | Column,
    seed: int = 1,
    unit: str = "character",
    percent: int = 90,
    suffix_first_percent: int = 20,
) -> Column:
    """A text rearranged for fill-in-the-middle training, as a struct.

    ``units``: how many units (``character`` or ``word``) the text has.  ``form``:
    ``psm`` for prefix, suffix, middle; ``spm`` for suffix, prefix, middle; ``plain`` if
    it stays as it is, as do empty texts, texts that hold a marker, and all but ``percent``
    of the others.  ``prefix_units`` and ``middle_units``: units in these parts, null for
    plain texts.  ``text``: the result, each part behind its marker.

    The draw depends on seed and key, so a repeated run gives the same result, and rows
    that repeat a key are cut by the same numbers.  A null text counts as empty, a null
    key as the empty string.
    """
    fields = ["units", "form", "prefix_units", "middle_units", "text"]

    def rearrange(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = []
        for found, name in zip(unit_counter(unit).texts(texts), keys.to_pylist()):
            data, n = found.data.tobytes(), found.units
            first, second, use, order = draws(seed, name)
            if not data or use % 100 >= percent or any(m.encode() in data for m in MARKERS):
                rows.append((n, "plain", None, None, data.decode()))
                continue
            cuts = sorted((first % (n + 1), second % (n + 1)))
            a, b = map(found.place, cuts)
            prefix, middle, suffix = ((m + part.decode()) for m, part in zip((PREFIX, MIDDLE, SUFFIX), (data[:a], data[a:b], data[b:])))
            if order % 100 < suffix_first_percent:
                rows.append((n, "spm", cuts[0], cuts[1] - cuts[0], suffix + prefix + middle))
            else:
                rows.append((n, "psm", cuts[0], cuts[1] - cuts[0], prefix + suffix + middle))
        columns = zip(*rows) if rows else [()] * 5
        types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], fields)

    kind = "struct<units: long, form: string, prefix_units: long, middle_units: long, text: string>"
    return F.arrow_udf(rearrange, kind)(whole_text(text), F.coalesce(as_column(key).cast("string"), F.lit("")))


def as_column(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def original_text(text: str | Column, form: str | Column) -> Column:
    """The text that ``fill_in_middle`` rearranged, rebuilt from its result and form alone."""
    text, form = as_column(text), as_column(form)

    def part(marker: str, following: str) -> Column:
        return F.substring_index(F.substring_index(text, following, 1), marker, -1)

    middle = F.substring_index(text, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX)))
        .otherwise(text)
    )


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut, with digests of the rearranged and the rebuilt text."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = documents.select("doc_id", fill_in_middle("text", "doc_id").alias("found")).select("doc_id", "found.*")
    return found.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(original_text("text", "form"), 256).alias("restored_sha256"),
    )
