"""Packing tokenised documents into training sequences of one length, with few gaps.

Lengths are whole numbers up to the sequence length, so however large the corpus,
what has to be planned is a histogram of that many counts.  The plan is made on
the histogram: for the longest piece left, the gap behind it is looked up among
the single lengths, sums of two and sums of three that are still available, and
a combination that fills it exactly is used as often as the counts allow.
Where none exists, the longest piece that fits goes in and the search goes on
with the smaller gap.  Tasks then number the pieces of each length and read
their places off the plan.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.llm.encoding import encoder
from transitlake.llm.tables import schema_with, stored, whole_text


def exact_fill(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that add up to ``gap``, the longest first; None if there are none."""
    if left[gap]:
        return [gap]
    half = np.arange(gap // 2, gap)
    pair = half[(left[half] > 0) & (left[gap - half] > (half == gap - half))]
    if len(pair) and pair[-1] > 0:
        return [int(pair[-1]), gap - int(pair[-1])]
    for a in np.flatnonzero(left[: gap - 1])[::-1]:
        if 3 * a < gap:
            break
        b = np.arange((gap - a + 1) // 2, min(a, gap - a - 1) + 1)
        c = gap - a - b
        fits = (left[b] > (b == a)) & (left[c] > (c == a).astype(int) + (c == b))
        if fits.any():
            i = np.flatnonzero(fits)[-1]
            return [int(a), int(b[i]), int(c[i])]
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """(lengths in one sequence, number of such sequences) that use up all counted lengths."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            inside, gap = Counter({longest: 1}), capacity - longest
            left[longest] -= 1
            while gap:
                fill = exact_fill(left, gap)
                if fill is None:
                    fitting = np.flatnonzero(left[: gap + 1])
                    if not len(fitting):
                        break
                    fill = [int(fitting[-1])]
                for length in fill:
                    inside[length] += 1
                    left[length] -= 1
                    gap -= length
            again = min(int(left[length]) // n for length, n in inside.items())
            for length, n in inside.items():
                left[length] -= again * n
            plan.append((inside, again + 1))
    return plan


def places(plan: list[tuple[Counter, int]]) -> np.ndarray:
    """A row for each length in each kind of sequence, ordered by length and rank.

    Columns: length, first rank of the pieces that go there, how many go into each
    sequence, the first sequence's number, and their offset in it.
    """
    used: Counter = Counter()
    rows, sequence = [], 0
    for inside, times in plan:
        offset = 0
        for length, n in sorted(inside.items(), reverse=True):
            rows.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(
    documents: DataFrame, tokenizer: str, capacity: int, end: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document as token ids closed by ``end``, cut into pieces of at most ``capacity``.

    Columns: the key, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).  Only documents
    longer than ``capacity`` are cut.  Null counts as the empty text, which is the end
    token alone; repeated rows are documents of their own.
    """
    columns = documents.select(F.col(key).alias("key"), whole_text(text).alias("text"))
    kind = columns.schema["key"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, at = batch.column("key"), 0
            for ids, ends in encoder(tokenizer).encode(batch.column("text")):
                n = len(ends) - 1
                sizes = np.diff(ends) + 1
                closed = np.full(len(ids) + n, end, "<u4")
                closed[np.arange(len(ids)) + np.repeat(np.arange(n), sizes - 1)] = ids
                pieces = -(-sizes // capacity)
                owner = np.repeat(np.arange(n), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[owner] - start, capacity)
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
                data = pa.Array.from_buffers(
                    pa.binary(), len(owner), [None, pa.py_buffer(offsets), pa.py_buffer(closed)]
                )
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(owner + at)), *map(pa.array, (piece.astype(np.int32), start, length)), data],
                    ["key", "piece", "start", "length", "ids"],
                )
                at += n

    found = columns.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids binary")
    return found.withColumnRenamed("key", key)


def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the rows of each length within the task."""
    task = TaskContext.get().partitionId()
    seen: Counter = Counter()
    for batch in batches:
        ranks = []
        for length in batch.column("length").to_pylist():
            ranks.append(seen[length])
            seen[length] += 1
        ranks, tasks = pa.array(ranks, pa.int64()), pa.array(np.full(len(batch), task))
        yield pa.RecordBatch.from_arrays([*batch.columns, tasks, ranks], [*batch.schema.names, "task", "rank"])


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each goes.

    ``pieces`` has a ``length`` from 1 to ``capacity`` in every row, and any other
    columns but ``task`` and ``rank``.  No two pieces overlap and every sequence is
    filled from 0 on without gaps.  An empty table gives an empty one.
    """
    pieces = stored(pieces.mapInArrow(numbered, schema_with(pieces, "task long, rank long")), "pieces")
    sizes = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    # At most one row for each possible length.
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = places(plan_sequences(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(sizes, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
    ranked = ranked.drop("task", "before")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, each, sequence, offset = table.T
        keys = (length << 48) + first
        for batch in batches:
            n, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = np.searchsorted(keys, (n << 48) + rank, "right") - 1
            step = rank - first[row]
            where = [pa.array(sequence[row] + step // each[row]), pa.array(offset[row] + step % each[row] * n)]
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *where], [*kept, "sequence_id", "offset"]
            )

    return ranked.mapInArrow(placed, schema_with(ranked.drop("rank"), "sequence_id long, offset long"))


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: (sequence_id, ids), from packed pieces that kept their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return joined.select("sequence_id", F.expr("aggregate(parts, X'', (a, p) -> concat(a, p.ids))").alias("ids"))


def place_documents(documents: DataFrame, capacity: int = 4096) -> DataFrame:
    """Every document's place in training sequences, with a checksum of its ids."""
    pieces = token_pieces(documents, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", capacity, end=1)
    packed = pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return place_documents(spark.read.parquet(f"{folder}/documents.parquet"))
