"""Groups of texts connected by likeness, found through shared signature keys.

Works on different texts: each has one 64-bit id, made from its content, however
often it occurs.  Groups aren't compared pair by pair.  Every member is first
compared with one other member of its key, another one in each round.  What is
connected by then needs no more comparisons, and small keys are done.  The last step looks at the
members of larger keys that still hold different groups, and finds the alike pairs among them by
their rarest shingles (see ``possible_pairs``).  So no alike pair that shares a key falls apart, and large groups
stay cheap, whether their members are alike or not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.components import connected_components
from transitlake.llm.tables import marked, marks, stored
from transitlake.llm.text_arrays import in_slices

PIVOT_ROUNDS = 4
#: Alike texts share at least this part of all their shingles.
SIMILARITY = 0.8
SKETCH_BITS = 1024
#: Rarer shingles that travel with each one, to tell whether two texts have met before.
EARLIER = 4


def different(batch: pa.RecordBatch, seen: set[int]) -> pa.RecordBatch:
    """The rows of ids that ``seen`` doesn't have yet; it gets them."""
    new = []
    for i in batch.column("id").to_pylist():
        new.append(i not in seen)
        seen.add(i)
    return batch.filter(pa.array(new, pa.bool_()))


def shared_keys(texts: DataFrame, keys: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """(key, id) of the texts that share a key with another text; ``keys`` gives each text's list of long keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            batch = different(batch, seen)
            yield pa.RecordBatch.from_arrays([batch.column("id"), keys(batch.column("text"))], ["id", "keys"])

    rows = texts.select("id", "text").mapInArrow(sign, "id long, keys array<long>")
    rows = rows.select(F.explode("keys").alias("key"), "id")
    of_key = Window.partitionBy("key")
    rows = rows.withColumns({"least": F.min("id").over(of_key), "most": F.max("id").over(of_key)})
    return rows.where("least != most").select("key", "id").distinct()


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, text) of the texts in ``ids``, once each. Few others travel between tasks."""
    found = marks(ids)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            yield different(batch.filter(pa.array(marked(found, batch.column("id").to_numpy()))), seen)

    some = texts.select("id", "text").mapInArrow(likely, "id long, text string")
    return some.join(ids.distinct(), "id", "left_semi").groupBy("id").agg(F.first("text").alias("text"))


def sketch_of(shingles: list[int]) -> np.ndarray:
    """Numbers with a bit for each of SKETCH_BITS groups of shingles: whether their number is odd."""
    odd = np.bincount(np.array(shingles, np.int64) & SKETCH_BITS - 1, minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def possible_pairs(texts: DataFrame, groups: DataFrame, shingles: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Pairs (a, b) of texts in different groups, among them all that share 0.8 of their shingles or more.

    ``groups`` has the ``id`` and ``component`` of each text.  These bounds keep this from comparing everything:

    - Sets that are so alike share one of the rarest fifth of their shingles (and one more), in any common order.
      Shingles that occur in the same texts stand together in that order and count as one: texts that share a
      passage meet once for it, not once for each of its shingles.
    - With i shared shingles, at most i / 4 can belong to one of the two alone, which is a ninth of the shingles of both.
      A shingle that no other text has always does, so at least one of the two has no more than a ninth of those.
    - A sketch has a bit for each of many groups of shingles, set if a text has an odd number of them. Two sketches
      differ in no more bits than the texts differ in shingles.
    """
    sketch = [f"sketch{i}" for i in range(SKETCH_BITS // 64)]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in in_slices(batch.column("text"), 1 << 20):
                rest, found = batch.slice(at, len(part)), shingles(part)
                bits = [sketch_of(x) for x in found.to_pylist()]
                # Half of each hash will do: shingles that coincide can only make texts look more alike.
                short = pa.ListArray.from_arrays(found.offsets, pa.array(found.values.to_numpy().astype(np.int32)))
                columns = [*(rest.column(c) for c in ("number", "id", "component")), short, *map(pa.array, np.array(bits).T)]
                yield pa.RecordBatch.from_arrays(columns, ["number", "id", "component", "shingles", *sketch])

    kind = "number long, id long, component long, shingles array<int>, " + ", ".join(f"{c} long" for c in sketch)
    # Texts travel under short numbers here, for there is a row for each of their shingles.
    rows = texts.join(groups, "id").select(F.monotonically_increasing_id().alias("number"), "id", "component", "text")
    rows = stored(rows.mapInArrow(split, kind), "shingle-sets")
    heads = rows.select("number", "id", "component", F.size("shingles").alias("n"))
    parts = rows.select("number", F.explode("shingles").alias("shingle"))
    common = parts.groupBy("shingle").agg(F.count("*").alias("texts"), F.bit_xor(F.xxhash64("number")).alias("holders")).where("texts > 1")
    # The number of texts in the upper half puts rare shingles first; the lower half stands for which texts they are.
    # Should two sets of texts coincide in it, more texts meet, never fewer.
    ranked = F.shiftleft("texts", 32) + F.col("holders").bitwiseAND((1 << 32) - 1)
    shared = parts.join(common, "shingle").select("number", ranked.alias("shingle")).repartition("number")
    shared = shared.groupBy("number").agg(F.array_sort(F.collect_list("shingle")).alias("shared")).join(heads, "number")
    # Shingles of its own are the rarest of a text.
    own = F.col("n") - F.size("shared")
    rarest = F.col("n") - F.ceil(F.col("n") * SIMILARITY - 1e-9) + 1 - own
    rare = shared.withColumn("own", own).withColumn("rare", F.array_distinct(F.slice("shared", 1, F.greatest(rarest, F.lit(0)).cast("int"))))
    rare = rare.select("number", "id", "component", "n", "own", "rare", F.posexplode("rare").alias("place", "shingle"))
    earlier = F.slice("rare", F.greatest(F.col("place") + 1 - EARLIER, F.lit(1)), F.least("place", F.lit(EARLIER)))
    rare = stored(rare.select("number", "id", "component", "n", "own", "shingle", earlier.alias("earlier")), "rare")
    sizes = rare.groupBy("shingle", "component").agg(F.count("*").alias("size")).groupBy("shingle")
    sizes = sizes.agg(F.count("*").alias("components"), F.max(F.struct("size", "component"))["component"].alias("largest"))
    sizes = sizes.where("components > 1").select("shingle", "largest")
    # The largest group of a shingle isn't compared with itself.
    some = stored(rare.join(sizes, "shingle").join(rows.select("number", *sketch), "number").drop("number"), "rare-shared")
    others = some.where("component != largest").drop("largest")
    others = others.select("shingle", *(F.col(c).alias(f"other_{c}") for c in others.columns if c != "shingle"))
    common_part = F.least(F.col("n") - F.col("own"), F.col("other_n") - F.col("other_own"))
    differing = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in sketch)
    # Two texts are a pair where they first meet, and from one side: that of the largest group or of the lesser id.
    close = (F.col("component") != F.col("other_component")) & ((F.col("component") == F.col("largest")) | (F.col("id") < F.col("other_id")))
    for least_apart in (F.col("own") + F.col("other_own"), differing):
        close &= (least_apart * 4 <= common_part) & (least_apart * 9 <= F.col("n") + F.col("other_n"))
    close &= ~F.arrays_overlap("earlier", "other_earlier")
    pairs = some.where("own * 9 <= n").join(others, "shingle").where(close)
    pairs = pairs.union(some.where("own * 9 > n").join(others.where("other_own * 9 <= other_n"), "shingle").where(close))
    return pairs.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def alike_groups(
    texts: DataFrame,
    keys: Callable[[pa.Array], pa.Array],
    alike: Callable[[list[str], list[str]], np.ndarray],
    shingles: Callable[[pa.Array], pa.Array],
) -> DataFrame:
    """(id, component) of every text that has an alike one among those it shares a key with.

    ``texts`` has ``id`` (long, the same for equal texts only) and ``text`` without
    nulls; ``alike`` decides on lists of first and second texts, and ``shingles`` lists each
    text's different shingles, of which alike texts share 0.8 or more.  The component is
    the least id in the group.
    """
    members = stored(shared_keys(texts, keys), "members")
    contents = stored(texts_of(texts, members.select("id")), "contents")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                same = alike(part.column("text").to_pylist(), part.column("other_text").to_pylist())
                yield part.select(["a", "b"]).filter(pa.array(same))

    # Keys with the same members take the same pivots. Only a few rows of a key leave each task here.
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("id"), "id"))
    pivots = stored(members.withColumn("place", place).where(F.col("place") <= PIVOT_ROUNDS), "pivots")
    links = tested = None
    for number in range(PIVOT_ROUNDS + 1):
        groups = None if links is None else stored(connected_components(links), "groups")

        def grouped(rows: DataFrame) -> DataFrame:
            """(key, id, component) by the links found so far."""
            if groups is None:
                return rows.select("key", "id", F.col("id").alias("component"))
            return rows.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))

        now = grouped(members)
        if number < PIVOT_ROUNDS:
            pivot = grouped(pivots.where(F.col("place") == number + 1))
            pairs = now.withColumnRenamed("id", "a").join(pivot.toDF("key", "b", "other"), "key").where("component != other")
            pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        else:
            # In a smaller key, every pair has had its turn.
            kinds = now.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n"))
            kinds = kinds.where(f"least != most and n > {PIVOT_ROUNDS + 1}")
            rest = stored(now.join(kinds.select("key"), "key", "left_semi").select("id", "component").distinct(), "rest")
            pairs = possible_pairs(contents, rest, shingles)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        tested = pairs if tested is None else tested.union(pairs)
        filled = pairs.join(contents.withColumnRenamed("id", "a"), "a")
        filled = filled.join(contents.toDF("b", "other_text"), "b")
        found = stored(filled.mapInArrow(compare, "a long, b long"), "links")
        links = found if links is None else links.union(found)
    return connected_components(links)
