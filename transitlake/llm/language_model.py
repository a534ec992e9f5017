"""Scoring texts by a word-pair language model with deleted interpolation.

The probability of a word after another one mixes three estimates: the share of
the pair among the first word's pairs, the share of the word among all tokens,
and an equal share for every word.  The mixture's weights depend on how frequent
the first word is, and are learnt by expectation-maximisation on held-out counts:
each training token is judged by the counts of all others.

Texts are read in slices.  A slice asks for the corpus counts of its different
words and pairs, as sorted blocks of hashes; tasks that each own a range of
hashes add up the blocks and answer with what the other slices add.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.tables import fold, stored, whole_text
from transitlake.llm.text_arrays import BASE, in_slices, mix, words

#: Closes every text, and stands before its first word.
END = np.uint64(0x2545F4914F6CDD1D)
SLICE_BYTES = 1 << 23
#: A part of the hashes has as many different ones as so many slices hold.
SLICES_IN_PART = 4
#: Contexts are told apart by the binary length of their count.
CONTEXTS = 24
#: Held-out probabilities are gathered in steps of a quarter of a power of two.
GRID = 160


def packed(numbers: np.ndarray) -> bytes:
    """Numbers in compressed form, their high bytes together, which are mostly alike."""
    return zlib.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    found = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(found.T).view(kind).ravel()


def packed_hashes(hashes: np.ndarray) -> bytes:
    """Rising hashes as their differences."""
    return packed(np.diff(hashes, prepend=np.uint64(0)).astype("<u8"))


def unpacked_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, "<u8"), dtype=np.uint64)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens of consecutive texts as numbers of the slice's own words."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at, part in in_slices(batch.column("text"), SLICE_BYTES):
            found = words(part)
            tokens = np.insert(found.hashes, found.offsets[1:], END)
            vocabulary, tokens = np.unique(tokens, return_inverse=True)
            own = (batch.column(c).slice(at, len(part)) for c in ("key", "train"))
            lists = [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), x) for x in own]
            sizes = (np.diff(found.offsets) + 1).astype("<i8")
            data = [pa.array([x]) for x in (sizes.tobytes(), packed(tokens.astype("<u4")), packed_hashes(vocabulary))]
            names = ["slice", "keys", "trains", "sizes", "tokens", "vocabulary"]
            yield pa.RecordBatch.from_arrays([pa.array([number]), *lists, *data], names)
            number += 1


class Slice:
    """One stored slice: its tokens, different pairs, and the order in which counts are asked for."""

    def __init__(self, row: dict, parts: int):
        self.sizes, self.tokens = np.frombuffer(row["sizes"], "<i8"), unpacked(row["tokens"], "<u4").astype(np.int64)
        vocabulary = unpacked_hashes(row["vocabulary"])
        self.words = len(vocabulary)
        self.before = np.concatenate([[np.searchsorted(vocabulary, END)], self.tokens[:-1]])
        pairs = mix(vocabulary[self.before] * np.uint64(BASE) + vocabulary[self.tokens])
        pairs, self.pairs = np.unique(pairs, return_inverse=True)
        self.train = np.repeat(np.array(row["trains"], bool), self.sizes)
        self.hashes = np.concatenate([vocabulary, pairs])
        # Words go to even parts and pairs to odd ones.
        self.part = (self.hashes % np.uint64(parts)).astype(np.int64) * 2
        self.part[self.words :] += 1
        self.order = np.argsort(self.part, kind="stable")

    def counts(self) -> np.ndarray:
        """Training tokens of each word, then of each pair."""
        found = [np.bincount(x[self.train], minlength=n) for x, n in ((self.tokens, self.words), (self.pairs, len(self.hashes) - self.words))]
        return np.concatenate(found)


def logs(x: np.ndarray) -> np.ndarray:
    return np.log2(x, out=np.full(len(x), -np.inf), where=x > 0)


def contexts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(counts.astype(float))[1], CONTEXTS - 1)


def mixture_weights(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of pair, word and equal share for each context, from the held-out tokens in each cell."""
    context, word, pair = cells // GRID**2, cells // GRID % GRID, cells % GRID
    shares = np.stack([np.where(x > 0, 2.0 ** ((x - 1) / 4), 0) for x in (pair, word)] + [np.ones(len(cells))])
    weights = np.full((3, CONTEXTS), 1 / 3)
    for _ in range(100):
        parts = weights[:, context] * shares
        parts *= counts / parts.sum(axis=0)
        # One token for each part keeps contexts without tokens defined.
        weights = np.stack([np.bincount(context, weights=p, minlength=CONTEXTS) for p in parts]) + 1e-3
        weights /= weights.sum(axis=0)
    return weights


def score_texts(documents: DataFrame, train: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) for every row of ``documents``.

    The model learns from the rows where ``train`` holds and scores all.  Tokens are
    runs of other characters than ASCII white space, with A-Z as a-z, and one end for
    each text; null counts as the empty text, which is the end alone.  ``n_known``
    counts tokens that the training rows have, ``train_tokens`` all tokens of those.
    ``score`` is the model's log10 probability of the text, ``base_score`` that of
    single words with half a count added to each.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(train, F.lit(False)).alias("train"), whole_text(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    fields = f"slice long, keys array<{kind}>, trains array<boolean>, sizes binary, tokens binary, vocabulary binary"
    texts = stored(rows.mapInArrow(slices, fields), "slices")
    parts = max(8, texts.count() // SLICES_IN_PART)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = Slice(row, parts)
                counts, hashes = own.counts()[own.order].astype("<u4"), own.hashes[own.order]
                part, starts = np.unique(own.part[own.order], return_index=True)
                ends = np.append(starts[1:], len(hashes))
                asked = [(packed_hashes(hashes[a:b]), zlib.compress(counts[a:b].tobytes(), 1)) for a, b in zip(starts, ends)]
                columns = [pa.array(part), pa.array(np.full(len(part), row["slice"])), *(pa.array(x, pa.binary()) for x in zip(*asked))]
                yield pa.RecordBatch.from_arrays(columns, ["part", "slice", "hashes", "counts"])

    def answer(group: pa.Table) -> pa.Table:
        hashes = [unpacked_hashes(x) for x in group.column("hashes").to_pylist()]
        counts = [zlib.decompress(x) for x in group.column("counts").to_pylist()]
        sizes = list(map(len, hashes))
        different, place = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = np.bincount(place, weights=np.frombuffer(b"".join(counts), "<u4"), minlength=len(different)).astype("<i8")
        # Most words and pairs of a slice occur nowhere else: what the others add is mostly 0 and packs well.
        more = totals[place] - np.frombuffer(b"".join(counts), "<u4")
        found = np.split(more, np.cumsum(sizes)[:-1])
        # The part's sums stand in its first row.
        sums = np.zeros((2, len(sizes)), np.int64)
        if group.column("part")[0].as_py() % 2 == 0:
            sums[:, 0] = (totals > 0).sum(), totals.sum()
        columns = [group.column("part"), group.column("slice"), pa.array([zlib.compress(x.tobytes(), 1) for x in found], pa.binary()), *map(pa.array, sums)]
        return pa.table(columns, ["part", "slice", "more", "vocabulary", "tokens"])

    asked = texts.mapInArrow(ask, "part long, slice long, hashes binary, counts binary")
    fields = "part long, slice long, more binary, vocabulary long, tokens long"
    answers = stored(asked.groupBy("part").applyInArrow(answer, fields), "answers")
    size = answers.agg(F.sum("vocabulary"), F.sum("tokens")).first()
    known_words, train_tokens = size[0] or 0, size[1] or 0
    equal = 1 / (known_words + 1)
    found = answers.groupBy("slice").agg(F.array_sort(F.collect_list(F.struct("part", "more"))).alias("answers"))
    counted = texts.join(found, "slice")

    def token_counts(batches: Iterator[pa.RecordBatch]):
        """Each slice with the corpus counts of its tokens, the words before them, and both together."""
        for batch in batches:
            for row in batch.to_pylist():
                own = Slice(row, parts)
                totals = own.counts()
                totals[own.order] += np.frombuffer(b"".join(zlib.decompress(x["more"]) for x in row["answers"]), "<i8")
                yield row, own, totals[own.tokens], totals[own.before], totals[own.words + own.pairs]

    def held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own, word, before, pair in token_counts(batches):
            word, before, pair = (x[own.train] - 1 for x in (word, before, pair))
            steps = [
                np.clip(np.rint(4 * (logs(x / np.maximum(all_, 1)) - np.log2(equal))) + 1, 0, GRID - 1)
                for x, all_ in ((word, max(train_tokens - 1, 1)), (pair, before))
            ]
            cells = contexts(before) * GRID**2 + steps[0].astype(np.int64) * GRID + steps[1].astype(np.int64)
            cells, counts = np.unique(cells, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts)], ["cell", "n"])

    # At most CONTEXTS * GRID * GRID cells.
    cells = counted.mapInArrow(held_out, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    weights = mixture_weights(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, own, word, before, pair in token_counts(batches):
            pairs, singles, rest = weights[:, contexts(before)]
            mixed = pairs * pair / np.maximum(before, 1) + singles * word / max(train_tokens, 1) + rest * equal
            base = np.log10((word + 0.5) / (train_tokens + 0.5 * (known_words + 1)))
            starts = np.cumsum(own.sizes) - own.sizes
            known, base, scores = (np.add.reduceat(x, starts) for x in ((word > 0).astype(np.int64), base, np.log10(mixed)))
            columns = [pa.array(row["keys"]), *map(pa.array, (own.sizes, known, np.full(len(starts), train_tokens), base, scores))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    fields = f"key {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return counted.mapInArrow(score, fields).withColumnRenamed("key", key)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability by a model of those outside fold 1 of 5."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    scores = score_texts(documents, fold("doc_id", 5) != 1)
    held_out = (fold("doc_id", 5) == 1).alias("held_out")
    return scores.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")
