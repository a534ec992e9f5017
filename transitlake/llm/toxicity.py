"""A linear classifier of toxic text over runs of characters, scaled by naive Bayes log-count ratios.

A document's features are the different five-character runs in it, hashed into a
table of fixed size.  Each feature has the value log(p / q), the ratio of the
smoothed shares of toxic and clean documents that hold it, and logistic
regression weighs the features.  Only runs whose ratio differs clearly from
chance take part, so long texts gather no noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.tables import fold, stored, whole_text
from transitlake.llm.text_arrays import character_runs, characters, in_slices

RUN = 5
TABLE_BITS = 20
#: Labelled documents that a fit uses at most, chosen by a hash of their key.
FIT_DOCUMENTS = 20_000
#: A feature's log ratio must be so many standard errors from 0, over so many documents.
CLEAR_ERRORS, CLEAR_DOCUMENTS = 4.0, 3


def features(texts: pa.Array, kept: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of ``texts``: first row, number of rows, and the different (row, feature) pairs in them.

    ``kept`` marks the features to give; by default all.
    """
    # A character takes several 8-byte numbers on the way.
    for at, part in in_slices(texts, 1 << 20):
        codes, places = characters(part)
        # A-Z count as a-z.
        codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
        runs, row = character_runs(codes, places, RUN)
        feature = (runs >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        if kept is not None:
            clear = kept[feature]
            feature, row = feature[clear], row[clear]
        pairs = np.unique(row << TABLE_BITS | feature)
        yield at, len(part), pairs >> TABLE_BITS, pairs & ((1 << TABLE_BITS) - 1)


@dataclass
class ToxicityModel:
    """``weights`` of the hashed features, 0 for those that take no part, and the score of no features."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        out = np.full(len(texts), self.bias)
        for at, n, row, feature in features(texts, self.weights != 0):
            out[at : at + n] += np.bincount(row, weights=self.weights[feature], minlength=n)
        return pa.array(1 / (1 + np.exp(-np.clip(out, -500, 500))))


def logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a regularised logistic regression over sparse rows, by Adam steps."""
    width, n = int(columns.max(initial=-1)) + 1, len(labels)
    at = np.append(np.zeros(width), np.log((labels.sum() + 1) / (n - labels.sum() + 1)))
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, 301):
        score = np.bincount(rows, weights=at[columns] * values, minlength=n) + at[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        slope = np.bincount(columns, weights=error[rows] * values, minlength=width) / n + 1e-4 * at[:-1]
        slope = np.append(slope, error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        at = at - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return at[:-1], float(at[-1])


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", most: int = FIT_DOCUMENTS
) -> ToxicityModel:
    """A model from the documents whose ``labels`` row has ``toxic`` 1 or 0; null labels are left out.

    Uses at most ``most`` of them, so what the driver gets is bounded: the
    counts of the features table, and the clear features of these documents.
    Without labelled documents of both kinds, every text gets the smoothed share of toxic
    ones: one half if there are none at all.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy(key).agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64(key), key).limit(most)
    rows = documents.select(key, whole_text(text).alias("text")).join(F.broadcast(chosen), key)
    rows = stored(rows.select("text", "toxic"), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, 1 << TABLE_BITS), np.int64)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for at, _, row, feature in features(batch.column("text")):
                for label in (0, 1):
                    found[label] += np.bincount(feature[toxic[at + row] == label], minlength=1 << TABLE_BITS)
        feature = np.flatnonzero(found.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (feature, *found[:, feature])], ["feature", "clean", "toxic"])

    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel(np.zeros(1 << TABLE_BITS), float(np.log((totals.get(1, 0) + 1) / (totals.get(0, 0) + 1))))
    clean, toxic = F.sum("clean") + 1, F.sum("toxic") + 1
    ratio = F.log(toxic / (totals.get(1, 0) + 2)) - F.log(clean / (totals.get(0, 0) + 2))
    counts = rows.mapInArrow(count, "feature long, clean long, toxic long").groupBy("feature")
    counts = counts.agg(ratio.alias("ratio"), F.sqrt(1 / clean + 1 / toxic).alias("error"), (clean + toxic - 2).alias("n"))
    clear = (F.abs("ratio") >= CLEAR_ERRORS * F.col("error")) & (F.col("n") >= CLEAR_DOCUMENTS)
    found = counts.where(clear).select("feature", "ratio").toPandas()
    ratios = np.zeros(1 << TABLE_BITS)
    ratios[found["feature"]] = found["ratio"]

    def design(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic")
            for at, n, row, feature in features(batch.column("text"), ratios != 0):
                ends = np.searchsorted(row, np.arange(n + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(feature.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([toxic.slice(at, n), lists], ["toxic", "features"])

    fitted = rows.mapInArrow(design, "toxic int, features array<int>").toPandas()
    sizes = fitted["features"].map(len).to_numpy(dtype=np.int64)
    columns = np.concatenate([np.zeros(0, np.int64), *fitted["features"]]).astype(np.int64)
    owners = np.repeat(np.arange(len(fitted)), sizes)
    weights, bias = logistic(owners, columns, ratios[columns], fitted["toxic"].to_numpy(dtype=float))
    dense = np.zeros(1 << TABLE_BITS)
    dense[: len(weights)] = weights * ratios[: len(weights)]
    return ToxicityModel(dense, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``documents`` with a ``score`` from 0 to 1; from 0.5 on a text is likelier toxic than not.

    Null counts as the empty text, which gets the score of a text without features.
    A column of the score's name is replaced.
    """
    judged = F.arrow_udf(model.score, "double")
    return documents.withColumn(score, judged(whole_text(text)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels outside fold 0 of 5."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity(documents, labels.where(fold("doc_id", 5) != 0))
    scored = score_toxicity(documents, model)
    held_out, predicted = fold("doc_id", 5) == 0, (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))
