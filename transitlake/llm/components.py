"""Connected components of links between rows, by distributed union-find."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.tables import stored


def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the task's links: each node but the least of its group is linked to that one."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    for batch in batches:
        for a, b in zip(batch.column("child").to_pylist(), batch.column("parent").to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    children = list(parent)
    for at in range(0, len(children), 100_000):
        part = children[at : at + 100_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int64()), pa.array([root(x) for x in part], pa.int64())], ["child", "parent"]
        )


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (a, b: long); the component is its least node.

    Each round joins the links of a node within one task, then lets nodes skip to their
    parent's parent, until every node points at a root.  Rounds grow with the
    logarithm of the longest chain.  No group has to fit into one task: a root's
    members are spread by their own ids.
    """
    ends = F.least("a", "b"), F.greatest("a", "b")
    forest = links.where("a != b").select(ends[1].alias("child"), ends[0].alias("parent"))
    while True:
        forest = forest.repartition("child").mapInArrow(union_find, "child long, parent long")
        forest = stored(forest.distinct(), "forest")
        above = forest.select(F.col("child").alias("parent"), F.col("parent").alias("root"))
        loose = forest.join(above, "parent", "left_semi").limit(1).count()
        if not loose and not forest.groupBy("child").count().where("count > 1").limit(1).count():
            break
        skipped = forest.join(above, "parent", "left").select("child", F.coalesce("root", "parent").alias("parent"))
        forest = skipped.union(forest.join(above, "parent", "left_semi").select("child", "parent"))
    roots = forest.select(F.col("parent").alias("id"), F.col("parent").alias("component")).distinct()
    return forest.select(F.col("child").alias("id"), F.col("parent").alias("component")).union(roots)
