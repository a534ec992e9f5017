"""Finding benchmark items inside documents, also with small edits.

Texts are compared word by word.  An item may begin at any word of a document, and
edits may have made it shorter or longer there, so each place has windows of a few lengths.
Every window is embedded by a random walk: it copies the word it stands on and, by a random bit
that depends on step and word, goes on or stays.  Two texts a few edits apart
walk together again soon after each edit, so edit distance turns into Hamming
distance, and keys of a few sampled steps find the close pairs.  Candidates are
verified by the exact edit distance between the item and the closest passage that begins there,
unless they share too few different words for that.

An edit spoils two pairs of neighbouring words at most, so only places followed by enough
pairs that items of one length have are embedded, and only keys that an item has leave a
task.  Both tests use marks of fixed size and lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.tables import marked, marks, numbered, stored, whole_text, without_rows
from transitlake.llm.text_arrays import BASE, BASE_INVERSE, PUNCTUATION, Words, in_slices, mix, powers, ranges, words

SIMILARITY = 0.8
#: Walks, samples of each walk, and steps in each sample.
WALKS, SAMPLES, SAMPLE_STEPS = 4, 10, 3
#: Which steps the samples take, as shares of the walk.
SAMPLED = np.random.default_rng(11).random((WALKS, SAMPLES, SAMPLE_STEPS))
WINDOWS_AT_ONCE = 8192


def edits(n: int) -> int:
    """Word edits that an item of ``n`` words may have."""
    return int(n * (1 - SIMILARITY) + 1e-9)


def word_pairs(hashes: np.ndarray) -> np.ndarray:
    """A hash of each two neighbouring words."""
    return mix(hashes[:-1] * np.uint64(BASE) + hashes[1:])


def of_length(pairs: np.ndarray, n: int) -> np.ndarray:
    """Word pairs as those of an item of ``n`` words."""
    return mix(pairs + np.uint64(n * 0x9E3779B97F4A7C15 % (1 << 64)))


def enough_pairs(hits: np.ndarray, n: int) -> np.ndarray:
    """Words where an item of ``n`` words may begin, with its edits; ``hits`` marks the items' pairs."""
    span = n + edits(n) - 1
    upto = np.zeros(len(hits) + 1 + span, np.int32)
    np.cumsum(hits, out=upto[1 : len(hits) + 1])
    upto[len(hits) + 1 :] = upto[len(hits)]
    return np.flatnonzero(upto[span:] - upto[: len(hits) + 1] >= n - 1 - 2 * edits(n))


def item_windows(found: Words, lengths: list[int], known: np.ndarray, known_of_length: np.ndarray):
    """Where items may begin in each text: first words, words of the item, and words up to its longest end.

    Places of a text that are followed by the same words count once.
    """
    if not len(found.hashes):
        return (np.zeros(0, np.int64),) * 3
    owners, pairs = found.owners(), word_pairs(found.hashes)
    hits = marked(known, pairs)
    some = np.zeros(len(found.offsets), bool)
    for n in lengths:
        some[owners[enough_pairs(hits, n)]] = True
    places = np.flatnonzero(some[owners])
    near = pairs[places[:-1]]
    starts = [places[enough_pairs(marked(known_of_length, of_length(near, n)), n)] for n in lengths if len(places)]
    sizes = np.repeat(np.array(lengths[: len(starts)], np.int64), [len(x) for x in starts])
    starts = np.concatenate([np.zeros(0, np.int64), *starts])
    most = np.array([edits(n) for n in range(max(lengths, default=0) + 1)])[sizes]
    spans = np.minimum(sizes + most, found.offsets[1:][owners[starts]] - starts)
    inside = spans >= sizes - most
    starts, sizes, spans = starts[inside], sizes[inside], spans[inside]
    first = different_windows(found.hashes, owners, starts, sizes, spans)
    return starts[first], sizes[first], spans[first]


def walk_keys(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ends: list[np.ndarray]) -> np.ndarray:
    """Keys of windows of words, to meet items of ``sizes`` words: a row for each start.

    ``ends`` has the windows' numbers of words, the longest last; each has a column for each sample.
    """
    steps, count = 3 * int(sizes.max(initial=0)), len(starts)
    padded = np.append(hashes, np.uint64(0))
    trail, places = np.empty((steps, count), np.uint64), np.empty((steps, count), np.int32)
    out = np.empty((count, len(ends), WALKS * SAMPLES), np.uint64)
    for walk in range(WALKS):
        at = np.zeros(count, np.int64)
        for step in range(steps):
            inside = at < ends[-1]
            trail[step] = word = padded[np.where(inside, starts + at, len(hashes))]
            places[step] = at
            coin = (word * np.uint64(BASE) + np.uint64((walk << 32) + step)) * np.uint64(0xD6E8FEB86659FD93)
            at += ((coin >> np.uint64(63)) != 0) & inside
        for sample, shares in enumerate(SAMPLED[walk]):
            number = walk * SAMPLES + sample
            picked = [((share * 3 * sizes).astype(np.int64), np.arange(count)) for share in shares]
            picked = [(trail[x], places[x]) for x in picked]
            for i, end in enumerate(ends):
                key = sizes.astype(np.uint64) + np.uint64(number << 32)
                for word, place in picked:
                    key = mix(key * np.uint64(BASE) + np.where(place < end, word, np.uint64(0)))
                out[:, i, number] = key
    return out.reshape(count, len(ends) * WALKS * SAMPLES)


def window_keys(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Keys of the windows at each start: as long as an item that lost or gained all its edits, and as the item."""
    most = np.array([edits(n) for n in range(int(sizes.max(initial=0)) + 1)])[sizes]
    return walk_keys(hashes, starts, sizes, [np.minimum(spans, x) for x in (sizes - most, sizes, spans)])


def different_windows(hashes: np.ndarray, owners: np.ndarray, starts: np.ndarray, sizes: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which windows of ``spans`` words are the first with their words and size in their text."""
    up, down = powers(BASE, len(hashes) + 1), powers(BASE_INVERSE, len(hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:-1], dtype=np.uint64)])
    content = mix((sums[starts + spans] - sums[starts]) * down[starts]) + owners[starts].astype(np.uint64)
    return np.unique(mix(mix(content) + sizes.astype(np.uint64)) + spans.astype(np.uint64), return_index=True)[1]


def lists(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values[ranges(starts, sizes)].view(np.int64)))


def signed_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words and keys of each item that has words."""
    for batch in batches:
        found = words(batch.column("text"), PUNCTUATION)
        sizes = np.diff(found.offsets)
        rows = np.flatnonzero(sizes)
        keys = list(walk_keys(found.hashes, found.offsets[rows], sizes[rows], [sizes[rows]]).view(np.int64))
        pairs = [word_pairs(found.hashes[a:b]) for a, b in zip(found.offsets[rows], found.offsets[rows + 1])]
        own = [of_length(x, len(x) + 1).view(np.int64) for x in pairs]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("item").take(pa.array(rows)),
                lists(found.hashes, found.offsets[rows], sizes[rows]),
                pa.array([x.view(np.int64) for x in pairs], pa.list_(pa.int64())),
                pa.array(own, pa.list_(pa.int64())),
                pa.array(keys, pa.list_(pa.int64())),
                pa.array([len(np.unique(found.hashes[a:b])) - edits(b - a) for a, b in zip(found.offsets[rows], found.offsets[rows + 1])], pa.int64()),
            ],
            ["item", "item_words", "pairs", "own_pairs", "keys", "least_shared"],
        )


def closest_beginnings(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edit distance of each item to the closest beginning of its window, and the words of that; a row each."""
    n, width = items.shape[1], np.arange(windows.shape[1] + 1, dtype=np.int32)
    last = np.tile(width, (len(items), 1))
    for i in range(n):
        now = np.empty_like(last)
        now[:, 0] = i + 1
        now[:, 1:] = np.minimum(last[:, 1:] + 1, last[:, :-1] + (items[:, i : i + 1] != windows))
        last = np.minimum.accumulate(now - width, axis=1) + width
    # Of equally close ones, the one nearest to the item's length.
    size = np.argmin(last.astype(np.int64) * (2 * len(width) + n) + np.abs(width - n), axis=1)
    return last[np.arange(len(last)), size], size


def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages at the starts of windows that are close enough to the item, with their edit distance."""
    for batch in batches:
        window, item, ends = (batch.column(c) for c in ("window_words", "item_words", "to_bytes"))
        sizes, spans = (np.diff(x.offsets.to_numpy()) for x in (item, window))
        distance, to_byte = np.full(len(batch), np.iinfo(np.int64).max), np.zeros(len(batch), np.int64)
        for n in np.unique(sizes):
            for rows in np.array_split(np.flatnonzero(sizes == n), 1 + (sizes == n).sum() * n // 1_000_000):
                a = item.take(pa.array(rows)).flatten().to_numpy().reshape(-1, n)
                # Words past the end of a text equal none.
                b = np.zeros((len(rows), n + edits(n)), np.int64)
                inside = np.arange(b.shape[1]) < spans[rows, None]
                b[inside] = window.take(pa.array(rows)).flatten().to_numpy()
                distance[rows], size = closest_beginnings(a, b)
                last = np.cumsum(spans[rows]) - spans[rows] + np.clip(size, 1, spans[rows]) - 1
                to_byte[rows] = ends.take(pa.array(rows)).flatten().to_numpy()[last]
        close = pa.array(distance <= sizes * (1 - SIMILARITY) + 1e-9)
        kept = [batch.column(c) for c in ("key", "item", "from_byte")]
        columns = [*kept, pa.array(to_byte), pa.array(sizes.astype(np.int64)), pa.array(distance)]
        yield pa.RecordBatch.from_arrays(columns, ["key", "item", "from_byte", "to_byte", "words", "edits"]).filter(close)


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id"
) -> DataFrame:
    """(key, item, from_byte, to_byte, similarity): the closest place of each benchmark item in each document.

    A match has a passage of any length within an edit distance of a fifth of the
    item's words; the passage may be the whole document.  Words are runs of letters and
    digits in lower case; items and documents without words, null ones too, match
    nothing.  ``from_byte`` and ``to_byte`` cut the passage out of the lower-case text
    in UTF-8.  Rows that repeat a key count as one document.
    """
    kinds = {c: f[n].dataType.simpleString() for c, f, n in (("key", documents.schema, key), ("item", benchmark.schema, item))}
    items = benchmark.select(F.col(item).alias("item"), F.lower(whole_text(text)).alias("text"))
    items = items.mapInArrow(signed_items, f"item {kinds['item']}, item_words array<long>, pairs array<long>, own_pairs array<long>, keys array<long>, least_shared long")
    items = stored(items, "items")
    known_pairs = marks(items.select(F.explode("pairs")))
    known_of_length = marks(items.select(F.explode("own_pairs")))
    known_keys = marks(items.select(F.explode("keys")))
    # One row for each different number of words.
    lengths = sorted(r[0] for r in items.select(F.size("item_words")).distinct().collect())

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in in_slices(batch.column("text")):
                found = words(part, PUNCTUATION)
                places = item_windows(found, lengths, known_pairs, known_of_length)
                for at in range(0, len(places[0]), WINDOWS_AT_ONCE):
                    some = (x[at : at + WINDOWS_AT_ONCE] for x in places)
                    yield likely(batch.column("key").slice(first), found, *some)

    def likely(texts: pa.Array, found: Words, starts: np.ndarray, sizes: np.ndarray, spans: np.ndarray) -> pa.RecordBatch:
        """The windows that share keys with items, with these keys."""
        keys = window_keys(found.hashes, starts, sizes, spans)
        shared = marked(known_keys, keys)
        some = shared.any(axis=1)
        starts, spans, keys, shared = starts[some], spans[some], keys[some], shared[some]
        owner = np.searchsorted(found.offsets, starts, "right") - 1
        ends = np.concatenate([[0], np.cumsum(shared.sum(axis=1))]).astype(np.int32)
        columns = [
            texts.take(pa.array(owner)),
            pa.array(found.starts[starts] - found.texts[owner]),
            lists(found.ends - found.texts[found.owners()], starts, spans),
            lists(found.hashes, starts, spans),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[shared].view(np.int64))),
        ]
        return pa.RecordBatch.from_arrays(columns, ["key", "from_byte", "to_bytes", "window_words", "keys"])

    rows = documents.select(F.col(key).alias("key"), F.lower(whole_text(text)).alias("text"))
    fields = f"key {kinds['key']}, from_byte long, to_bytes array<long>, window_words array<long>, keys array<long>"
    found = stored(rows.mapInArrow(windows, fields).withColumn("window", F.monotonically_increasing_id()), "windows")
    # Only numbers meet by key; the words follow once for each window and item.
    signed = items.select("item", F.explode("keys").alias("walk_key"))
    pairs = found.select("window", F.explode("keys").alias("walk_key")).join(signed, "walk_key").select("window", "item")
    pairs = pairs.distinct().join(found.drop("keys"), "window").join(items.select("item", "item_words", "least_shared"), "item")
    # An edit takes away one of the item's different words at most.
    pairs = pairs.where(F.size(F.array_intersect("item_words", "window_words")) >= F.col("least_shared"))
    pairs = pairs.select("key", "item", "from_byte", "to_bytes", "window_words", "item_words")
    fields = f"key {kinds['key']}, item {kinds['item']}, from_byte long, to_byte long, words long, edits long"
    share = F.col("edits") / F.col("words")
    closest = F.min(F.struct(share.alias("share"), "from_byte", "to_byte")).alias("closest")
    matches = pairs.mapInArrow(verified, fields).groupBy("key", "item").agg(closest)
    return matches.select(
        F.col("key").alias(key),
        F.col("item").alias(item),
        "closest.from_byte",
        "closest.to_byte",
        (1 - F.col("closest.share")).alias("similarity"),
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """``documents`` without those in which a benchmark item was found; see ``benchmark_matches``."""
    rows, row = numbered(documents, key)
    return without_rows(rows, benchmark_matches(rows, benchmark, row), row)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of a benchmark item in a document."""
    tables = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_matches(*tables)
