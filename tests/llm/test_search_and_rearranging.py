"""Lexical search, fill-in-the-middle and piece encoding against plain versions, on texts made up here."""

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from transitlake.llm import fill_in_middle, lexical_search, piece_encoding

SCHEMA = "doc_id long, text string, key string, score long, rank int, found string, ids int"
CLASHING = ("k", 5, 6, "f", 7)
ODD = [None, "", " ", "a", "...", "é漢字 ф", "word " * 30_000, "a" * 50_000, "\0\n\t x", "<P>a<S>", "same text", "same text"]


def made_up_texts(seed, count, letters="abcdeé ,\n", most=200):
    draw = random.Random(seed)
    return ODD + ["".join(draw.choices(letters, k=draw.randint(0, most))) for _ in range(count)]


def table(spark, texts, keys=None):
    return spark.createDataFrame([(i, t, *CLASHING) for i, t in zip(keys or range(len(texts)), texts)], SCHEMA)


@pytest.fixture(scope="module")
def model_path():
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def test_pieces_equal_those_of_the_library(model_path):
    library, model = SentencePieceProcessor(model_file=model_path), piece_encoding.PieceModel(model_path)
    draw, vocabulary = random.Random(3), list(model.texts.values())
    texts = [t or "" for t in made_up_texts(1, 3000, " \n.'slt1é<|A&漢ф▁  eeeaainŕ😀=-*", 60)]
    texts += ["".join(draw.choices(vocabulary, k=draw.randint(0, 12))) for _ in range(5000)]
    found = [ids[a:b].tolist() for ids, places in model.encode(pa.array(texts)) for a, b in zip(places, places[1:])]
    assert found == library.encode(texts)
    assert [model.decode(np.array(ids, np.int64)) for ids in found] == library.decode(found)


def test_piece_columns(spark, model_path):
    library, texts = SentencePieceProcessor(model_file=model_path), made_up_texts(2, 50)
    rows = table(spark, texts).select("*", piece_encoding.piece_ids("text", model_path).alias("pieces"))
    rows = rows.withColumn("decoded", piece_encoding.piece_text("pieces", model_path)).orderBy("doc_id")
    found = rows.collect()
    assert [np.frombuffer(r.pieces, "<u4").tolist() for r in found] == [[1, *library.encode(t or ""), 2] for t in texts]
    assert [r.decoded for r in found] == [t or "" for t in texts]
    assert rows.limit(0).count() == 0


def rearranged(text, key):
    """A plain version for characters, following the documented draw."""
    text = text or ""
    digits = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    first, second, use, order = (int(digits[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or use % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    parts = "<P>" + text[:a], "<S>" + text[b:], "<M>" + text[a:b]
    if order % 100 < 20:
        return len(text), "spm", a, b - a, parts[1] + parts[0] + parts[2]
    return len(text), "psm", a, b - a, "".join(parts)


def test_rearranged_texts_equal_a_plain_version(spark):
    texts = made_up_texts(4, 300, "ab é漢\n<P>", 3000)
    keys = [None, 7, 7, *range(3, len(texts))]
    rows = table(spark, texts, keys).select("*", fill_in_middle.fill_in_middle("text", "doc_id").alias("result"))
    rows = rows.withColumn("original", fill_in_middle.original_text("result.text", "result.form"))
    found = rows.collect()
    assert collections.Counter(tuple(r.result) for r in found) == collections.Counter(map(rearranged, texts, keys))
    assert all(r.original == (r.text or "") for r in found)
    assert {r.result.form for r in found} == {"plain", "psm", "spm"} and rows.limit(0).count() == 0


def test_words_stay_whole(spark):
    texts = made_up_texts(5, 200, "abcdefgh   \n", 3000)
    found = fill_in_middle.fill_in_middle("text", "doc_id", unit="word", percent=100)
    for r in table(spark, texts).select("text", found.alias("result")).collect():
        assert r.result.units == len((r.text or "").split())
        if r.result.form == "psm":
            prefix, rest = r.result.text[3:].split("<S>")
            suffix, middle = rest.split("<M>")
            assert prefix + middle + suffix == r.text
            assert (len(prefix.split()), len(middle.split())) == (r.result.prefix_units, r.result.middle_units)


def test_remembered_chunks_are_told_apart_by_content():
    counter = fill_in_middle.UnitCounter("character")
    pieces = [np.frombuffer(x.encode(), np.uint8) for x in ("abc", "éé")]
    assert [counter.inner_count(1, x) for x in (*pieces, pieces[0])] == [2, 1, 2]


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(documents, items, k):
    counts = [(i, collections.Counter(TERM.findall((t or "").lower()))) for i, t in documents]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    total, occurrences = len(counts), sum(n for *_, n in counts)
    out = []
    for item, text in items:
        scores = []
        for i, c, n in counts:
            score, length = 0, 10 + 90 * n * total // occurrences
            for term in set(TERM.findall((text or "").lower())) & set(c):
                holders = sum(term in other for _, other, _ in counts)
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holders + 1)))
                score += weight * (10**9 * c[term] // (1000 * c[term] + 8 * length))
            if score:
                scores.append((-score, i is not None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_search_equals_brute_force(spark):
    texts = made_up_texts(6, 300, "abcde  ", 120) + ["ab cd ab"] * 40
    keys = [None, *range(1000, 1000 + len(texts) - 1)]
    random.Random(1).shuffle(keys)
    items = [(1, "ab cd. E"), (1, "ab"), (None, "Word a"), (3, None), (4, "zzz"), (5, " ".join(texts[20:40]))]
    queries = spark.createDataFrame(items, "item_id int, text string")
    documents = table(spark, texts, keys).repartition(5)
    found = [tuple(r) for r in lexical_search.best_documents(documents, queries, 7).collect()]
    assert collections.Counter(found) == collections.Counter(plain_search(zip(keys, texts), items, 7))


def test_search_in_blocks_of_queries_and_empty_tables(spark, monkeypatch):
    documents = table(spark, made_up_texts(7, 50))
    queries = spark.createDataFrame([("x", "a b"), ("y", "b c"), ("z", "word")], "item_id string, text string")
    whole = lexical_search.best_documents(documents, queries).collect()
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 2)
    index = lexical_search.index_documents(documents)
    assert sorted(lexical_search.best_documents(documents, queries, index=index).collect()) == sorted(whole)
    assert lexical_search.best_documents(documents.limit(0), queries).count() == 0
    assert lexical_search.best_documents(documents, queries.limit(0)).count() == 0
