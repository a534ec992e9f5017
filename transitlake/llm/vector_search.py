"""Exact top-k search by inner product, with a three-phase uniform threshold.

A score is the sum of partial scores over slices of the dimensions.

1. In every block of candidates, each slice lists its best partial scores for a
   query.  The listed candidates' whole scores give a cutoff that at least k
   candidates reach.
2. The best cutoff of all blocks goes back to the queries.  A candidate that
   reaches it must reach an equal share of it in one slice at least, and the rest
   from what the other slices can give at most.  Only such entries are collected.
3. Their whole scores are resolved exactly, and each block passes on its k best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.llm.tables import stored

BLOCK_ROWS = 4096
SLICES = 2
LOWEST = -(1 << 62)


def blocks(rows: DataFrame, name: str, count: int) -> DataFrame:
    """``rows`` in ``count`` blocks: one row each, with its number and its rows as a list."""
    number = F.pmod(F.xxhash64("id"), F.lit(count)).alias(name)
    return rows.groupBy(number).agg(F.collect_list(F.struct(*rows.columns)).alias(f"{name}_rows"))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows, shorter ones filled with zeros."""
    sizes, values = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy()
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def partial_scores(queries: np.ndarray, candidates: np.ndarray) -> list[np.ndarray]:
    """For each slice the partial scores of every query with every candidate, exactly."""
    width = min(queries.shape[1], candidates.shape[1])
    bound = width * int(np.abs(queries).max(initial=0)) * int(np.abs(candidates).max(initial=0))
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    cuts = np.linspace(0, width, SLICES + 1).astype(int)
    queries, candidates = queries.astype(kind), candidates.astype(kind)
    return [queries[:, a:b] @ candidates[:, a:b].T for a, b in zip(cuts, cuts[1:])]


def best(query: np.ndarray, score: np.ndarray, vector: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among their query's k best; ties go to the smaller vector id."""
    order = np.lexsort((vector, -score, query))
    grouped = query[order]
    return order[np.arange(len(order)) - np.searchsorted(grouped, grouped) < k]


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """For each query its ``k`` candidates of the highest inner product: (query_id, rank, vec_id, score).

    Both tables have ``id`` (long) and ``vector`` (array of long, without nulls).  A
    candidate with the query's own id takes no part; ties go to the smaller id;
    shorter vectors count as filled with zeros.  Repeated queries are answered once.
    """
    queries = queries.select("id", "vector").where("id is not null and vector is not null").dropDuplicates(["id"])
    candidates = stored(candidates.select("id", "vector").where("id is not null and vector is not null"), "candidates")
    n_queries, n_candidates = (max(1, -(-t.count() // BLOCK_ROWS)) for t in (queries, candidates))
    candidate_blocks = blocks(candidates, "candidate", n_candidates)
    candidate_blocks = candidate_blocks.withColumn("query", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))))

    def with_candidates(rows: DataFrame) -> DataFrame:
        """Each block of queries beside each block of candidates."""
        numbers = F.explode(F.sequence(F.lit(0), F.lit(n_candidates - 1)))
        pairs = blocks(rows, "query", n_queries).withColumn("candidate", numbers)
        return pairs.join(candidate_blocks, ["query", "candidate"]).select("query_rows", "candidate_rows")

    def scored(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for i in range(len(batch)):
                query, candidate = (batch.column(c).slice(i, 1).flatten() for c in ("query_rows", "candidate_rows"))
                ids = [x.field("id").to_numpy() for x in (query, candidate)]
                scores = partial_scores(*(matrix(x.field("vector")) for x in (query, candidate)))
                yield query, *ids, scores, ids[0][:, None] == ids[1]

    def cutoffs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, query, candidate, scores, own in scored(batches):
            if len(candidate) <= k:
                continue
            listed = np.zeros(own.shape, bool)
            for partial in scores:
                np.put_along_axis(listed, np.argpartition(-partial, k, axis=1)[:, : k + 1], True, axis=1)
            row, column = np.nonzero(listed & ~own)
            total = sum(partial[row, column].astype(np.int64) for partial in scores)
            kept = best(row, total, candidate[column], k)
            row, total = row[kept], total[kept]
            last = np.flatnonzero(np.append(row[1:] != row[:-1], True))
            full = np.bincount(row, minlength=len(query))[row[last]] == k
            yield pa.RecordBatch.from_arrays([pa.array(query[row[last[full]]]), pa.array(total[last[full]])], ["id", "cutoff"])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, query, candidate, scores, own in scored(batches):
            cutoff = rows.field("cutoff").to_numpy()[:, None]
            most = [partial.max(axis=1, keepdims=True, initial=LOWEST) for partial in scores]
            enough = np.zeros(own.shape, bool)
            for partial, top in zip(scores, most):
                enough |= partial >= np.maximum(cutoff / len(scores), cutoff - (sum(most) - top))
            row, column = np.nonzero(enough & ~own)
            total = sum(partial[row, column].astype(np.int64) for partial in scores)
            reached = total >= cutoff[row, 0]
            row, vector, total = row[reached], candidate[column[reached]], total[reached]
            kept = best(row, total, vector, k)
            columns = [pa.array(x[kept]) for x in (query[row], vector, total)]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    safe = with_candidates(queries).mapInArrow(cutoffs, "id long, cutoff long").groupBy("id").agg(F.max("cutoff").alias("cutoff"))
    informed = queries.join(safe, "id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(LOWEST)))
    found = with_candidates(informed).mapInArrow(entries, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, on components in steps of 1/64."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(F.lit(64) * x.cast("double")))
    vectors = rows.where(F.coalesce(finite, F.lit(False))).select(F.col("vec_id").cast("long").alias("id"), steps.alias("vector"))
    return top_inner_products(vectors.where("id % 20 = 0"), vectors, 20)
