"""The best documents for each query by their shared words, found through bit-sliced Bloom signatures.

A document's signature is a Bloom filter of its terms.  Signatures of some documents of like size
are stored by bit instead of by document: one bitmap over the documents for each
position.  The bitmaps of a term's positions, combined, mark the documents that hold it, and
at times others, but never miss one.  A term that occurs repeatedly has further entries, one
for each of a few levels, so the marks also bound how often it occurs.

Summing the weights of the marked terms gives an upper bound of each document's score without
reading its text.  The documents of highest bound are scored exactly; what their scores leave
possible for others decides which documents can't be excluded, and all of those are scored exactly too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.llm.tables import marked, marks, stored, whole_text
from transitlake.llm.text_arrays import PUNCTUATION, in_slices, mix, words

#: Occurrences from which a term has a further entry.
LEVELS = np.array([1, 2, 3, 4, 6, 10])
#: Bits set for each entry, and bits of the signature for each entry at least.
HASHES, ENTRY_BITS = 4, 12
#: Documents in one block of signatures.
LEAST_BLOCK, LARGEST_BLOCK = 8, 256
#: Query terms, repeats among queries included, that are searched for at once.
TERMS_AT_ONCE = 20_000
#: How length counts: the share of a document's score discount that follows its length, in percent.
LENGTH_PERCENT = 90
#: Stands for a null key; it comes first, as nulls do.
NO_KEY = -(1 << 63)

INDEX = "keys array<long>, sizes array<long>, bits binary, terms array<long>, holders array<long>"
INDEX_TYPES = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]


def positions(terms: np.ndarray) -> np.ndarray:
    """Hashes of a term's entries: a row for each term, a column for each level, then for each bit."""
    seeds = np.arange(len(LEVELS) * HASHES, dtype=np.uint64).reshape(len(LEVELS), HASHES)
    return mix(terms[:, None, None] + mix(seeds, 5))


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, occurrences) of every different term in each text, and the number of terms in each text."""
    found = words(texts, PUNCTUATION)
    owners = found.owners()
    order = np.lexsort((found.hashes, owners))
    owners, terms = owners[order], found.hashes[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (owners[1:] != owners[:-1])
    first = np.flatnonzero(new)
    return owners[first], terms[first], np.diff(np.append(first, len(terms))), np.diff(found.offsets)


def blocks_of(entries: np.ndarray) -> Iterator[np.ndarray]:
    """Groups of documents with about as many entries, the largest first."""
    order = np.argsort(-entries, kind="stable")
    falling = entries[order]
    at = 0
    while at < len(order):
        alike = int(np.searchsorted(-falling, -falling[at] / 2, "right"))
        to = min(max(alike, at + LEAST_BLOCK), at + LARGEST_BLOCK)
        yield order[at:to]
        at = to


def index_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Signatures of all documents, stored; ``key`` is a whole number.

    Each row holds a block of documents: their keys, their numbers of terms, and the
    bitmaps of their signatures.  Some rows also list terms and how many documents of
    the rows since then hold each, so that exact document counts can be summed.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").fill_null(NO_KEY).to_numpy()
            for at, part in in_slices(batch.column("text")):
                owners, terms, times, sizes = term_counts(part)
                different, holders = np.unique(terms, return_counts=True)
                levels = np.searchsorted(LEVELS, times, "right")
                entries = np.bincount(owners, levels, len(part)).astype(np.int64)
                firsts = np.searchsorted(owners, np.arange(len(part) + 1))
                rows = []
                for block in blocks_of(entries):
                    width = 1 << max(6, int(ENTRY_BITS * entries[block].max()).bit_length())
                    bits = np.zeros((width, -(-len(block) // 8) * 8), bool)
                    for column, i in enumerate(block):
                        own = slice(firsts[i], firsts[i + 1])
                        places = positions(terms[own]) & np.uint64(width - 1)
                        bits[places[np.arange(len(LEVELS)) < levels[own, None]].ravel(), column] = True
                    listed = (different.view(np.int64), holders) if not rows else ([], [])
                    rows.append((keys[at + block], sizes[block], np.packbits(bits, axis=1).tobytes(), *listed))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), INDEX_TYPES)], ["keys", "sizes", "bits", "terms", "holders"]
                    )

    columns = documents.select(F.col(key).cast("long").alias("key"), whole_text(text).alias("text"))
    return stored(columns.mapInArrow(sign, INDEX), "signatures")


@dataclass
class Queries:
    """Some queries' different terms, and which each query has: ``uses[starts[i]:starts[i + 1]]`` are those of query i."""

    terms: np.ndarray
    uses: np.ndarray
    starts: np.ndarray
    weights: np.ndarray
    documents: int
    occurrences: int

    def shares(self, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a term of weight 1 adds to the score of a document with ``sizes`` terms that holds it ``times`` times."""
        length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * sizes * self.documents // self.occurrences
        return 1_000_000_000 * times // (1000 * times + 8 * length)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Adds the rows of ``values``, one for each term, up to one for each query."""
        return np.add.reduceat(values[self.uses], self.starts[:-1], axis=0)

    def bounds(self, sizes: np.ndarray, bits: bytes) -> np.ndarray:
        """Upper bounds of the scores: a row for each query, a column for each document of a block."""
        slices = np.frombuffer(bits, np.uint8).reshape(-1, -(-len(sizes) // 8))
        reached = np.zeros((len(self.terms), len(sizes)), np.int8)
        left, held = np.arange(len(self.terms)), np.uint8(255)
        for level in range(len(LEVELS)):
            places = (positions(self.terms[left])[:, level] & np.uint64(len(slices) - 1)).astype(np.int64)
            held = np.bitwise_and.reduce(slices[places], axis=1) & held
            some = held.any(axis=1)
            left, held = left[some], held[some]
            reached[left] += np.unpackbits(held, axis=1, count=len(sizes)).view(np.int8)
        most = np.minimum(np.append(LEVELS[1:] - 1, sizes.max(initial=0))[:, None], sizes)
        shares = np.concatenate([np.zeros((1, len(sizes)), np.int64), self.shares(most, sizes)])
        return self.sums(self.weights[:, None] * shares[reached, np.arange(len(sizes))])

    def scores(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """(first text, scores) of successive texts: a row for each query, a column for each text."""
        owners, terms, times, sizes = term_counts(texts)
        known = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        held = self.terms[known] == terms
        owners, known, times = owners[held], known[held], times[held]
        values = self.weights[known] * self.shares(times, sizes[owners])
        for at in range(0, len(texts), LARGEST_BLOCK):
            own = slice(*np.searchsorted(owners, [at, at + LARGEST_BLOCK]))
            table = np.zeros((len(self.terms), min(LARGEST_BLOCK, len(texts) - at)), np.int64)
            table[known[own], owners[own] - at] = values[own]
            yield at, self.sums(table)


def query_blocks(queries: DataFrame, item: str, text: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """(items, terms of each) of some queries at a time; those without terms are left out."""
    items, terms = [], []
    for row in queries.select(F.col(item).alias("item"), whole_text(text).alias("text")).toLocalIterator():
        found = np.unique(words(pa.array([row.text]), PUNCTUATION).hashes)
        if len(found):
            items.append(row.item)
            terms.append(found)
        if sum(map(len, terms)) >= TERMS_AT_ONCE:
            yield items, terms
            items, terms = [], []
    if items:
        yield items, terms


def document_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of ``terms``."""

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            found, holders = (batch.column(c).flatten().to_numpy() for c in ("terms", "holders"))
            at = np.minimum(np.searchsorted(terms, found.view(np.uint64)), len(terms) - 1)
            held = terms[at] == found.view(np.uint64)
            np.add.at(total, at[held], holders[held])
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "holders"])

    counts = index.select("terms", "holders").mapInArrow(some, "term long, holders long")
    # At most one row for each term of the queries at hand.
    found = counts.groupBy("term").agg(F.sum("holders").alias("holders")).toPandas()
    out = np.zeros(len(terms), np.int64)
    out[found["term"]] = found["holders"]
    return out


def best_documents(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 10,
    index: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    query: str = "text",
) -> DataFrame:
    """(item, rank, key, score) of the ``k`` documents that score highest for each query, equal scores by key.

    A term is a run of ASCII letters, digits and characters beyond ASCII; A-Z count as
    a-z.  Rare terms weigh more, repeats of a term add less and less, and long documents are
    discounted.  Documents with a score of 0 aren't listed.  ``index`` is a table from
    ``index_documents`` over the same documents, made if not given.

    Keys are whole numbers.  Rows that repeat a key or have a null key (which comes first) are documents of their own.
    Queries that repeat an item, or have none, are searched each on its own; queries without terms have no result.
    """
    spark = documents.sparkSession
    index = index_documents(documents, key, text) if index is None else index
    sizes = index.select(F.explode("sizes").alias("n")).where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)))
    total, occurrences = sizes.first()
    kinds = [f"{name} {frame.schema[name].dataType.simpleString()}" for frame, name in ((queries, item), (documents, key))]
    schema = f"{kinds[0]}, rank int, {kinds[1]}, score long"
    found = spark.createDataFrame([], schema)
    if total:
        for items, terms in query_blocks(queries, item, query):
            different = np.unique(np.concatenate(terms))
            holders = document_counts(index, different).tolist()
            weights = [math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holders]
            wanted = Queries(
                different,
                np.searchsorted(different, np.concatenate(terms)),
                np.concatenate([[0], np.cumsum(list(map(len, terms)))]),
                np.array(weights, np.int64),
                total,
                occurrences,
            )
            ranked = best_of_block(documents.select(F.col(key).cast("long").alias("key"), whole_text(text).alias("text")), index, wanted, k)
            names = spark.createDataFrame(list(enumerate(items)), f"number long, {kinds[0]}")
            ranked = ranked.join(names, "number")
            found = found.union(ranked.select(item, "rank", F.col("key").cast(documents.schema[key].dataType).alias(key), "score"))
    return found


def good_enough(scores: np.ndarray, keys: np.ndarray, least: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which scores (a row for each query) are above ``least``, or equal to it with a key up to ``last``; never 0."""
    return (scores > least[:, None]) | (scores == least[:, None]) & (keys <= last[:, None]) & (scores > 0)


def best_of_block(documents: DataFrame, index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(number, rank, key, score) of the best documents for each of the queries at hand."""
    count = len(queries.starts) - 1

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The task's documents of highest bound for each query."""
        bounds, keys = np.zeros((count, k), np.int64), np.zeros((count, k), np.int64)
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("keys", "sizes", "bits"))):
                own, sizes = (x.values.to_numpy() for x in row[:2])
                new = queries.bounds(sizes, row[2].as_py())
                for i in np.flatnonzero((new >= np.maximum(bounds[:, -1:], 1)).any(axis=1)):
                    both, names = np.append(bounds[i], new[i]), np.append(keys[i], own)
                    best = np.lexsort((names, -both))[:k]
                    bounds[i], keys[i] = both[best], names[best]
        number, _ = np.nonzero(bounds)
        held = bounds > 0
        yield pa.RecordBatch.from_arrays([*map(pa.array, (number, bounds[held], keys[held]))], ["number", "score", "key"])

    def ranked(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("number").orderBy(F.desc("score"), "key")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def exact(keys: DataFrame, least: np.ndarray, last: np.ndarray) -> DataFrame:
        """Scores of the documents with these keys that are above ``least``, or equal to it with a key up to ``last``."""
        hashed = F.xxhash64("key").alias("hash")
        found = marks(keys.select(hashed))

        def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                some = batch.filter(pa.array(marked(found, batch.column("hash").to_numpy())))
                yield some.select(["key", "text"])

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names = batch.column("key").to_numpy()
                for first, part in in_slices(batch.column("text")):
                    for at, scores in queries.scores(part):
                        own = names[first + at : first + at + scores.shape[1]]
                        number, column = np.nonzero(good_enough(scores, own, least, last))
                        values = number, own[column], scores[number, column]
                        yield pa.RecordBatch.from_arrays([*map(pa.array, values)], ["number", "key", "score"])

        rows = documents.withColumn("key", F.coalesce("key", F.lit(NO_KEY))).select("key", "text", hashed)
        rows = rows.mapInArrow(likely, "key long, text string").join(keys, "key", "left_semi")
        return rows.mapInArrow(score, "number long, key long, score long")

    columns = index.select("keys", "sizes", "bits")
    first = ranked(columns.mapInArrow(highest, "number long, score long, key long")).select("key").distinct()
    # At most one row for each query at hand.
    nothing, anything = np.zeros(count, np.int64), np.full(count, NO_KEY)
    found = ranked(exact(stored(first, "likely"), nothing, anything)).where(F.col("rank") == k).toPandas()
    least, last = nothing, anything
    least[found["number"]], last[found["number"]] = found["score"], found["key"]

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keys of all documents that may be among the best of a query."""
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("keys", "sizes", "bits"))):
                own, sizes = (x.values.to_numpy() for x in row[:2])
                bounds = queries.bounds(sizes, row[2].as_py())
                held = good_enough(bounds, own, least, last).any(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(own[held])], ["key"])

    candidates = stored(columns.mapInArrow(possible, "key long").distinct(), "possible")
    best = ranked(exact(candidates, least, last))
    return best.withColumn("key", F.when(F.col("key") != NO_KEY, F.col("key")))


def item_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    tables = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return best_documents(*tables)
