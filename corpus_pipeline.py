"""The corpus pipeline: documents in, packed training sequences out.

Each stage takes (spark, docs, folder), where ``folder`` holds the labels and the
benchmark, and returns a DataFrame that is written before the next stage reads
it.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.decontamination import without_benchmark
from transitlake.llm.line_dedup import without_repeated_lines
from transitlake.llm.near_duplicates import near_duplicate_classes
from transitlake.llm.packing import place_documents
from transitlake.llm.tables import free_name, numbered, stored, without_rows
from transitlake.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are likelier toxic than not."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity(docs, labels)
    score = free_name(docs, "toxicity")
    return score_toxicity(docs, model, score=score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts lines that repeat earlier ones; every document stays."""
    return without_repeated_lines(docs).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    rows, row = numbered(docs, "doc_id")
    return without_rows(rows, near_duplicate_classes(rows, row).where("not kept"), row).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places what is left in training sequences."""
    return place_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each result stored for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
