"""Connected components of a graph given by its links."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvspark.workspace import stage

#: Links that a task ties to their smallest nodes at a time, which bounds its memory.
LINKS_AT_ONCE = 1 << 19


def _tie(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """The nodes of some links, each with the smallest node it reaches by them; smallest nodes are left out."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.split(at, 2)
    root = np.arange(len(nodes))
    while (root[x] != root[y]).any():
        least = np.minimum(root[x], root[y])
        np.minimum.at(root, root[x], least)
        np.minimum.at(root, root[y], least)
        while (root != root[root]).any():
            root = root[root]
    tied = root != np.arange(len(nodes))
    return pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[root[tied]])], ["a", "b"])


def _tie_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append([batch.column(c).to_numpy() for c in ("a", "b")])
        size += batch.num_rows
        if size >= LINKS_AT_ONCE:
            yield _tie(*(np.concatenate(x) for x in zip(*held, strict=True)))
            held, size = [], 0
    if size:
        yield _tie(*(np.concatenate(x) for x in zip(*held, strict=True)))


def _hangs(links: DataFrame) -> bool:
    """Whether any node ``a`` hangs on several nodes ``b``, or on one that hangs itself."""
    ends = links.select(F.col("a").alias("node"), "b").union(links.select("b", F.lit(None).cast("long")))
    nodes = ends.groupBy("node").agg(F.min("b").alias("least"), F.max("b").alias("most"), F.count_if(F.col("b").isNull()).alias("holds"))
    return not nodes.filter("least < most or (least is not null and holds > 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node; a component is called by its smallest node.

    ``links`` has columns ``a`` and ``b`` of longs without nulls.  Each task
    first ties the nodes of a block of links to the smallest they reach.  With
    several blocks, nodes may be left that hang on several others or on one
    that hangs itself.  Then a round ties the larger neighbours of every node
    to its smallest neighbour, and then the smaller ones.  The number of
    rounds grows with the logarithm of the longest chain.
    """
    links = links.select("a", "b").filter("a != b").distinct()
    while True:
        links = stage(links, "links")
        blocks = math.ceil(links.count() / LINKS_AT_ONCE) or 1
        links = stage(links.coalesce(blocks).mapInArrow(_tie_links, "a long, b long"), "links")
        if blocks == 1 or not _hangs(links):
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b")).distinct()
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tied = stage(larger.union(links.join(least, "a").select("a", F.col("least").alias("b"))).filter("a != b").distinct(), "links")
        least = tied.groupBy("a").agg(F.min("b").alias("least"))
        smaller = tied.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = smaller.union(least.select("a", F.col("least").alias("b"))).filter("a != b").distinct()
