"""Text corpus operators on small tables that each test makes up, odd rows included."""

import collections
import glob
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from transitlake.llm import decontamination, language_model, packing, token_counts
from transitlake.llm import toxicity, url_filters, vector_search, warc
from transitlake.llm.encoding import Encoder
from transitlake.llm.tables import MARK_BITS, SHUFFLE_CLEANUP, mark_words, marked, marks, stored

SCHEMA = "doc_id long, text string, source string"


def prose(seed, n=60):
    """Made-up text of ``n`` words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(tokenizers, name):
    draw = random.Random(1)
    texts = ["", "  ", "it's<|endoftext|> a", "a  b", "IT'S 3rd", "é x"]
    texts += ["".join(draw.choices(" \n.'slt1é<|A&", k=draw.randint(0, 30))) for _ in range(2000)]
    encoder = Encoder(f"{tokenizers}/{name}")
    found = [ids[a:b].tolist() for ids, ends in encoder.encode(pa.array(texts)) for a, b in zip(ends, ends[1:])]
    assert found == [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_token_counts_use_the_cache(spark, scratch, tokenizers):
    rows = documents(spark, ["one two", None, "", "one two", "three"])
    path = f"{tokenizers}/byte_bpe_50k.json"
    for _ in range(2):
        counts = token_counts.count_tokens(rows, path, f"{scratch}/cache")
        assert [r.n_tokens for r in counts.orderBy("doc_id").collect()] == [2, 0, 0, 2, 1]
    # The second run found every text in the cache.
    assert spark.read.parquet(f"{scratch}/cache").count() == 3
    assert token_counts.count_tokens(rows.limit(0), path, f"{scratch}/cache").count() == 0


def test_packing_keeps_every_id_once(spark, tokenizers):
    rows = documents(spark, [prose(i, i * 7) for i in range(25)] + [None, "", prose(1, 7)])
    pieces = packing.token_pieces(rows, f"{tokenizers}/word_bpe_49k.json", 64, end=1)
    packed = packing.pack(pieces, 64)
    placed = packed.orderBy("sequence_id", "offset").toPandas()
    assert (placed.offset == placed.groupby("sequence_id").length.cumsum() - placed.length).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 64
    assert sum(len(r.ids) for r in packing.sequences(packed).collect()) == 4 * placed.length.sum()
    assert sorted(map(zlib.crc32, placed.ids)) == sorted(zlib.crc32(r.ids) for r in pieces.collect())
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_exact_complements_leave_no_gaps():
    assert packing.plan_sequences({5: 1, 4: 1, 3: 2, 2: 1, 1: 3}, 10) and len(packing.plan_sequences({6: 2, 4: 2}, 10)) == 1
    plan = packing.plan_sequences({7: 3, 2: 3, 1: 3}, 10)
    assert sum(times for _, times in plan) == 3


def test_url_rules(spark):
    urls = ["http://A.NET/x", "https://example.net/en/1?q", "http://b.example.com/de/", "http://x.org/fr/", "http://net", None,
            "nothing", "http://evil.com/a.net/"]
    rows = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    judged = url_filters.judge_urls(rows, url_filters.CRAWL_RULES).orderBy("page_id").collect()
    assert [r.rule for r in judged] == ["net/", "example.net/en/", "example.com/de/", "org/fr/", None, None, None, None]
    assert [r.verdict for r in judged] == ["block", "allow", "block", "allow", "allow", "allow", "allow", "allow"]


def test_vector_search_equals_brute_force(spark):
    vectors = np.random.default_rng(2).integers(-5, 5, (150, 9))
    vectors[20:30] = vectors[3]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(999, None)], "id long, vector array<long>")
    found = vector_search.top_inner_products(rows.where("id % 10 = 0"), rows, 4).toPandas()
    for i in range(0, 150, 10):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((np.arange(150), -scores)) if j != i][:4]
        assert found[found.query_id == i].sort_values("rank").vec_id.tolist() == best
    assert vector_search.top_inner_products(rows.limit(0), rows, 4).count() == 0


def test_warc_records_refer_to_their_response(spark):
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n"
    page = "<title>T &amp; U</title><script>x</script><p>café</p>b".encode("latin-1")
    source = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Payload-Digest": "sha1:A"}
    rows = spark.createDataFrame([(1, source, head + page), (2, None, None)], "n int, headers map<string,string>, block binary")
    found = {(r.n, r.record_type): r for r in warc.derive_records(rows).collect()}
    text, metadata = found[1, "conversion"], found[1, "metadata"]
    assert text.record_text == "café\nb" and text.record_headers["WARC-Refers-To"] == "<urn:uuid:1>"
    assert "title: T & U" in metadata.record_text and "source-payload-digest: sha1:A" in metadata.record_text
    assert found[2, "conversion"].record_text == ""


def test_language_model_prefers_seen_pairs(spark):
    rows = documents(spark, ["a b c d"] * 20 + ["a b", "b a", None, ""])
    scores = language_model.score_texts(rows, F.col("doc_id") < 20).orderBy("doc_id").collect()
    assert scores[20].score > scores[21].score and scores[20].base_score == pytest.approx(scores[21].base_score)
    assert (scores[22].n_tokens, scores[22].train_tokens) == (1, 100)


def test_model_counts_equal_plain_ones(spark):
    texts = ["a b A", None, "", "a c\td", "d a  b e", "B"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = [(t or "").lower().split() + [None] for t in texts]
    counts = collections.Counter(t for row in tokens[:4] for t in row)
    total = sum(counts.values())
    found = {r.doc_id: r for r in language_model.score_texts(documents, F.col("doc_id") < 4).collect()}
    assert len(found) == len(texts)
    for i, row in enumerate(tokens):
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in row)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(row), sum(t in counts for t in row), total)
        assert found[i].base_score == pytest.approx(base)


def test_benchmark_items_are_found_with_edits(spark):
    item = prose(5, 30)
    edited = item.split()
    edited[7] = "changed"
    del edited[15]
    texts = [prose(1), f"{prose(2)} {item.upper()} {prose(3)}", f"{prose(2)} {' '.join(edited)} {prose(4)}", None, ""]
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    found = decontamination.benchmark_matches(documents(spark, texts), items).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 1), (2, 1)] and found[0].similarity == 1
    assert decontamination.without_benchmark(documents(spark, texts), items.limit(0)).count() == 5


def test_items_are_found_with_words_removed_or_inserted(spark):
    item = prose(5, 40)
    fewer = " ".join(w for i, w in enumerate(item.split()) if i % 6 != 1)
    more = " ".join(w + " new" * (i % 6 == 1) for i, w in enumerate(item.split()))
    texts = [f"{prose(2)} {fewer} {prose(3)}", f"{prose(4)} {more} {prose(6)}", item[: item.rindex(" ")], prose(7)]
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.benchmark_matches(documents(spark, texts), items).orderBy("doc_id").collect()
    assert [round(40 * (1 - r.similarity)) for r in found] == [7, 7, 1]
    assert [texts[r.doc_id].encode()[r.from_byte : r.to_byte].decode() for r in found] == [fewer, more, texts[2]]


def test_items_longer_than_all_documents_are_no_error(spark):
    items = spark.createDataFrame([(1, prose(5, 40))], "item_id long, text string")
    assert decontamination.benchmark_matches(documents(spark, [prose(5, 30)]), items).count() == 0


def test_toxicity_learns_from_labels(spark):
    texts = [prose(i, 20) + (" scoundrel" if i % 3 == 0 else "") for i in range(120)] + [None]
    rows = documents(spark, texts)
    labels = rows.where("doc_id < 90").select("doc_id", F.when(F.col("doc_id") % 3 == 0, 1).otherwise(0).alias("toxic"))
    model = toxicity.fit_toxicity(rows, labels)
    scores = [r.score for r in toxicity.score_toxicity(rows, model).orderBy("doc_id").collect()]
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(90, 120)) and 0 <= scores[120] < 0.5


def test_marks_of_a_long_table_reach_the_driver_in_few_rows(spark):
    hashes = spark.range(300_000).select(F.xxhash64("id").alias("hash"))
    assert mark_words(hashes).count() <= 1 << (MARK_BITS - 6)
    found, values = marks(hashes), np.array([r[0] for r in hashes.limit(5_000).collect()])
    assert marked(found, values).all()
    places = {(v & (2**64 - 1)) >> (64 - MARK_BITS) for v, in hashes.collect()}
    assert set(np.flatnonzero(found).tolist()) == places


def test_stored_steps_leave_no_shuffle_files(spark):
    folder = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", "/tmp")

    def shuffled():
        return set(glob.glob(f"{folder}/**/blockmgr-*/*/shuffle_*", recursive=True))

    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    before, setting = shuffled(), spark.conf.get(SHUFFLE_CLEANUP)
    counts.collect()
    plain = shuffled()
    assert plain - before
    rows = stored(counts, "counts")
    assert not shuffled() - plain and spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert len(rows.collect()) == 10
