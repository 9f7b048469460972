"""Groups of linked rows: connected components of pairs, and links found without listing all pairs of a group."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditscope.llm.shingles import least_overlap
from creditscope.operators.sizing import join_small, materialize
from creditscope.session import run_folder

#: Nodes of one bucket that a task compares with the others that are not connected with them yet.
PART_NODES = 256


def _stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What the pairs (a, b) of each batch connect, as pairs of its smallest node with each other one."""
    for batch in batches:
        parent: dict = {}

        def root(node, parent: dict = parent):
            while (up := parent.setdefault(node, node)) != node:
                parent[node] = node = parent[up]
            return node

        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        found = [(root(node), node) for node in parent if root(node) != node]
        if found:
            a, b = zip(*found, strict=True)
            yield pd.DataFrame({"a": a, "b": b})


def component_labels(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for each node of ``pairs``.

    In every round, tasks first connect what the pairs before them connect.  Then
    each node moves to its first neighbour, and on to where that one moves; the
    pairs shrink to those between different nodes that are left.
    Nodes are ordered by themselves and by a hash in turn: the one ends stars at
    once, the other cuts long chains to about a third.  Only grouped minima and
    joins are needed, so neither a large component nor a node with very many
    pairs has to fit into one task.  Each round's tables are written and reread, so that
    joins are planned by true sizes, not by estimates that grow with the rounds.
    """
    folder = run_folder(pairs.sparkSession, "components")

    def written(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    edges = pairs.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").distinct()
    edges = written(edges.mapInPandas(_stars, edges.schema))
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        rank = lambda node, turn=turn: F.struct(F.xxhash64(node, F.lit(turn)) if turn % 2 else F.lit(0), F.col(node).alias("node"))
        both = edges.union(edges.select("b", "a"))
        moves = both.groupBy("a").agg(F.min(rank("b")).alias("to")).where(F.col("to") < rank("a")).select(F.col("a").alias("from"), "to.node")
        moves = written(moves.toDF("from", "to"))
        on = moves.toDF("to", "on")
        moves = written(moves.join(on, "to", "left").select("from", F.coalesce("on", "to").alias("to")))

        def moved(rows: DataFrame, column: str, moves: DataFrame = moves) -> DataFrame:
            return rows.join(moves, F.col(column) == F.col("from"), "left").withColumn(column, F.coalesce("to", column)).drop("from", "to")

        labels = written(moved(labels, "label"))
        edges = written(moved(moved(edges, "a"), "b").where("a <> b").distinct().mapInPandas(_stars, edges.schema))
        turn += 1
    least = labels.groupBy("label").agg(F.min("node").alias("least")).where("least <> label")
    return written(labels.join(least, "label", "left").select("node", F.coalesce("least", "label").alias("label")))


def _may_link(percent: int) -> Column:
    """Whether the sizes of both sets and the places of what they share allow enough overlap."""
    x, y = (lambda name, side=side: F.col(f"{side}.{name}") for side in "xy")
    return F.least(x("n") - x("at"), y("n") - y("at")) >= least_overlap(x("n"), y("n"), percent)


def _apart(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Postings of the buckets that still hold several components.

    Adds the ``label`` of each node, the ``main`` label of its bucket, and in how many ``parts`` the bucket is compared.
    """
    known = materialize(postings.join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("label", F.coalesce("label", "key")))
    by_label = known.groupBy("bucket", "label").agg(F.count("*").alias("members"))
    parts = F.ceil(F.sum("members") / PART_NODES).cast("int").alias("parts")
    main = by_label.groupBy("bucket").agg(F.max_by("label", "members").alias("main"), F.count("*").alias("labels"), parts)
    return known.join(main.where("labels > 1").drop("labels"), "bucket")


def spanning_links(
    postings: DataFrame, percent: int, verified: Callable[[DataFrame], DataFrame], rarest: Callable[[DataFrame], DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Verified links (a, b) that connect whatever all links together would connect, and the label of each linked node.

    ``postings`` says which sets share a bucket: bucket, key, n (size of the
    key's set) and at (members of the set that cannot be shared any more; 0 if
    unknown).  ``verified`` keeps the true links of a table of distinct pairs.

    Each node is first compared with one member of every bucket it is in.  What
    is connected by then need not be compared again; the other nodes of a bucket
    meet in parts, so that a bucket with very many of them is spread over tasks.
    They meet only sets of such sizes as the places of what they share allow.

    Where a bucket tells little about its sets, ``rarest`` gives postings for a table of keys
    by the rarest members of each set.  The nodes left in such buckets then meet only if they
    share one of these, so that many edited copies of one text are not all compared with each other.
    """
    shared = materialize(postings.groupBy("bucket").agg(F.count("*").alias("sharing")).where("sharing > 1").select("bucket"))
    postings = materialize(join_small(postings, shared, "bucket", "inner"))
    pairs = lambda rows: rows.select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()

    classed = postings.withColumn("class", F.floor(F.log("n") / np.log(100 / percent)))
    hub = classed.groupBy("bucket", "class").agg(F.min(F.struct("at", "key", "n")).alias("y"))
    near = classed.alias("x").join(hub, ["bucket", "class"]).where((F.col("x.key") != F.col("y.key")) & _may_link(percent))
    links = materialize(verified(pairs(near)))

    labels = component_labels(links, "a", "b")
    apart = _apart(postings, labels)
    if rarest is not None:
        apart = _apart(rarest(materialize(apart.select("key").distinct())), labels)
    apart = materialize(apart)
    sizes = apart.groupBy("bucket", "n").agg(F.min("at").alias("at")).alias("y")
    x = apart.where("label <> main").alias("x").join(sizes, (F.col("x.bucket") == F.col("y.bucket")) & _may_link(percent))
    x = x.select("x.*", F.col("y.n").alias("size"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).alias("x")
    y = apart.withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int")).alias("y")
    once = (F.col("y.label") == F.col("y.main")) | (F.col("x.key") < F.col("y.key"))
    same = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.size") == F.col("y.n")) & (F.col("x.part") == F.col("y.part"))
    rest = x.join(y, same & (F.col("x.label") != F.col("y.label")) & once & _may_link(percent))
    more = materialize(verified(pairs(rest)))
    if more.isEmpty():
        return links, labels
    return links.union(more), component_labels(labels.toDF("a", "b").union(more), "a", "b")


def placed(sets: DataFrame, nodes: DataFrame, links: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """``key``, n_shingles, component_id and linked_to of every row of ``sets`` (key, n, same).

    ``nodes`` (same, node, last) has the smallest and largest key of equal sets,
    ``links`` and ``labels`` are those of spanning_links.  linked_to names one row that the row is linked with.
    """
    partner = links.union(links.select("b", "a")).toDF("node", "other").groupBy("node").agg(F.min("other").alias("other"))
    rows = sets.join(nodes, "same", "left").join(labels, "node", "left").join(partner, "node", "left")
    copy = F.when(F.col("key") != F.col("node"), F.col("node")).when(F.col("last") != F.col("node"), F.col("last"))
    return rows.select(
        F.col("key").alias(key),
        F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("label", "node", "key").alias("component_id"),
        F.coalesce(copy, "other").alias("linked_to"),
    )
