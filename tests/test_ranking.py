"""Distributed numbering within groups equals row_number() over the same window."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from transitlake.operators.ranking import number_within_groups


def test_matches_row_number_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(5000):
        # One group holds most rows, as a busy mode does; values repeat to create ties.
        g = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", "c", None])
        rows.append((g, rnd.randint(0, 40), f"k{i:05d}"))
    df = spark.createDataFrame(rows, "g string, v int, k string")
    order = [F.desc("v"), F.asc("k")]
    ours = number_within_groups(df, ["g"], "v", order[1:], "n")
    ref = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("long"))
    assert ours.columns == ref.columns
    assert sorted(map(tuple, ours.collect()), key=str) == sorted(map(tuple, ref.collect()), key=str)


def test_numbers_are_dense_per_group_even_with_ties(spark):
    df = spark.createDataFrame([("x", 1)] * 50 + [("y", 2)] * 3, "g string, v int")
    got = number_within_groups(df, ["g"], "v", [], "n").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append(r.n)
    assert sorted(by_group["x"]) == list(range(1, 51))
    assert sorted(by_group["y"]) == [1, 2, 3]


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], "g string, v int")
    got = number_within_groups(df, ["g"], "v", [], "n")
    assert got.columns == ["g", "v", "n"] and got.count() == 0


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 5))), min_size=1, max_size=60),
)
def test_generated_inputs_number_like_row_number(spark, rows):
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(rows)], "g string, v int, k int")
    order = [F.desc("v"), F.asc("k")]
    ours = number_within_groups(df, ["g"], "v", order[1:], "n")
    ref = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("long"))
    assert sorted(map(tuple, ours.collect()), key=str) == sorted(map(tuple, ref.collect()), key=str)
