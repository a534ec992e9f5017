"""The corpus pipeline and its stages on tables made up here: planted copies, odd rows, clashing column names."""

import random

import pytest

import corpus_pipeline
from transitlake.llm import toxicity

CLASHING = ["row", "number", "toxicity", "repeats", "repeat_number", "score", "key", "id", "content_digest", "_row"]


def prose(seed, n=60):
    """Made-up text of ``n`` words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(n))


def edited(text, seed, share):
    """``text`` with a share of its words replaced."""
    draw, words = random.Random(seed), text.split()
    for i in draw.sample(range(len(words)), int(share * len(words))):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def table(spark, texts):
    rows = [(i, t, *range(len(CLASHING))) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} int" for c in CLASHING))


@pytest.mark.parametrize("toxic, expected", [([], 0.5), ([1] * 6, 7 / 8), ([0] * 6, 1 / 8), ([None] * 3, 0.5)])
def test_labels_of_one_kind_give_the_smoothed_share(spark, toxic, expected):
    rows = table(spark, [prose(i) for i in range(8)] + [None])
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    model = toxicity.fit_toxicity(rows, labels)
    assert {round(r.score, 9) for r in toxicity.score_toxicity(rows, model).collect()} == {round(expected, 9)}


def test_pipeline_keeps_clean_documents_and_packs_them(spark, scratch):
    item, line, copied = prose(900, 40), prose(901, 30), prose(902, 200)
    clean = [prose(i) for i in range(60)] + [f"{prose(61)}\n{line}", f"{prose(62)}\n{line}", copied]
    bad = [prose(i) + " scoundrel villain" for i in range(100, 160)]
    # The near copy has other lines, so it is left to the stage that compares whole documents.
    words = edited(copied, 1, 0.01).split()
    near = "\n".join(" ".join(words[i : i + 5]) for i in range(0, len(words), 5))
    texts = clean + bad + [near, f"{prose(63)} {item} {prose(64)}", None, "", "x " * 50_000]
    rows = table(spark, texts)
    rows.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(len(clean) <= i < len(clean) + len(bad))) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in packed}
    assert set(range(len(clean))) - kept == set()
    assert kept & set(range(len(clean), len(clean) + len(bad) + 2)) == set()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, rows, scratch)
        assert found.columns == rows.columns
        assert all(tuple(r)[2:] == tuple(range(len(CLASHING))) for r in found.collect())
        assert stage(spark, rows.limit(0), scratch).count() == 0


def classes_of(df):
    return {r.doc_id: r.class_id for r in df.collect()}
