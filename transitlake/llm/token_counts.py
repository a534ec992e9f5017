"""Token counts of whole texts, kept in a cache that is keyed by content and tokenizer.

Counting tokens is dear and corpora repeat themselves, between snapshots and
within one.  Each text is reduced to a digest; only digests that the cache lacks
for this tokenizer are encoded, once each, and their counts are appended to it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.encoding import encoder
from transitlake.llm.tables import free_name, whole_text
from transitlake.plans.workspace import new_workspace

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"


def tokenizer_version(path: str) -> str:
    """A digest of the tokenizer file: another vocabulary or setting is another version."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    cache: str,
    text: str = "text",
    normalise: Callable[[Column], Column] = whole_text,
) -> DataFrame:
    """``documents`` with ``n_tokens``, the number of tokens of each whole text.

    ``tokenizer`` is a ``tokenizers`` file that every executor can read.  ``cache``
    is a folder on shared storage: a Parquet table (digest, n_tokens) partitioned by
    tokenizer version, made if missing.  ``normalise`` maps the text to a form under
    which equal contents have equal counts; by default null is the empty text, which
    has no tokens.  Repeated rows are kept; other columns pass through, but for an
    earlier ``n_tokens``, which is replaced.
    """
    spark = documents.sparkSession
    version = tokenizer_version(tokenizer)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("tokenizer").parquet(cache)
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)

    content = documents.select(normalise(F.col(text)).alias("content"))
    content = content.withColumn("digest", F.unhex(F.sha2("content", 256)))

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drops digests that this task has passed on before, so that copies don't travel."""
        seen: set[bytes] = set()
        for batch in batches:
            digests = batch.column("digest").to_pylist()
            new = np.zeros(len(digests), bool)
            for i, digest in enumerate(digests):
                if digest not in seen:
                    seen.add(digest)
                    new[i] = True
            yield batch.filter(pa.array(new))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in different(batches):
            sizes = [np.diff(ends) for _, ends in encoder(tokenizer).encode(batch.column("content"))]
            counts = pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))
            yield pa.RecordBatch.from_arrays([batch.column("digest"), counts], ["digest", "n_tokens"])

    # One shuffle by digest serves the search in the cache and the removal of copies.
    digests = content.mapInArrow(different, content.schema).repartition("digest")
    missing = digests.join(known, "digest", "left_anti").select("digest", "content")
    counted = missing.mapInArrow(count, "digest binary, n_tokens long").withColumn("tokenizer", F.lit(version))
    counted.write.mode("append").partitionBy("tokenizer").parquet(cache)

    known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    known = known.groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))
    digest = free_name(documents, "content_digest")
    keyed = documents.drop("n_tokens").withColumn(digest, F.unhex(F.sha2(normalise(F.col(text)), 256)))
    return keyed.join(known.withColumnRenamed("digest", digest), digest, "left").drop(digest)


def document_token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    Starts from an empty cache of its own.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    size = F.octet_length(whole_text("text")).cast("long")
    slim = documents.select("doc_id", "text", size.alias("n_bytes"))
    counts = count_tokens(
        slim, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", new_workspace(spark, "token-counts")
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
