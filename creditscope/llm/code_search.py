"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into four segments.  Codes at distance d differ by at most
d // 4 bits in one of them, so all codes nearer than 4 * (r + 1) are found by
looking up segments that differ by up to r bits.  The radius r grows until the
k-th neighbour is that near.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditscope.llm.corpus import read_table
from creditscope.operators.sizing import materialize

SEGMENTS, SEGMENT_BITS = 4, 16


def sign_code(vector: Column) -> Column:
    """64-bit code of a vector: bit i tells whether entry i is positive; longer vectors fold by exclusive or."""
    bits = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i % 64)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda code, bit: code.bitwiseXOR(bit))


def _segments(code: Column) -> Column:
    return F.array(*(F.shiftrightunsigned(code, SEGMENT_BITS * i).bitwiseAND(2**SEGMENT_BITS - 1) for i in range(SEGMENTS)))


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10, key: str = "id", code: str = "code") -> DataFrame:
    """query, rank (from 1), neighbour and distance of the ``k`` rows nearest to each query.

    Both tables have a ``key`` and a 64-bit ``code``; a query's own key is no
    neighbour.  Equal distances are ordered by key.  Rows with a null key or code
    are left out; a table of fewer rows gives fewer neighbours.  Equal codes are
    stored once with their k + 1 smallest keys, so copies cost nothing.
    """
    rows = rows.select(F.col(key).alias("neighbour"), F.col(code).alias("code")).dropna().distinct()
    per_code = Window.partitionBy("code").orderBy("neighbour")
    rows = materialize(rows.withColumn("n", F.row_number().over(per_code)).where(F.col("n") <= k + 1).drop("n"))
    index = materialize(rows.select("code").distinct().select("code", F.posexplode(_segments(F.col("code"))).alias("segment", "value")))
    open_ = materialize(queries.select(F.col(key).alias("query"), F.col(code).alias("wanted")).dropna().distinct())
    there = rows.limit(k + 1).count()
    best = open_.join(rows.limit(0)).select("query", "neighbour", F.lit(0).alias("distance"))
    done = best
    for radius in range(SEGMENT_BITS + 1):
        masks = F.split(F.lit(",".join(str(sum(1 << b for b in bits)) for bits in combinations(range(SEGMENT_BITS), radius))), ",").cast("array<int>")
        probes = open_.select("query", "wanted", F.posexplode(_segments(F.col("wanted"))).alias("segment", "value"))
        probes = probes.select("query", "wanted", "segment", F.explode(masks).alias("mask"), "value").withColumn("value", F.col("value").bitwiseXOR(F.col("mask"))).drop("mask")
        met = probes.join(index, ["segment", "value"]).select("query", "wanted", "code").distinct()
        distance = F.bit_count(F.col("wanted").bitwiseXOR(F.col("code")))
        found = met.join(rows, "code").where("neighbour <> query").select("query", "neighbour", distance.alias("distance"))
        nearest = Window.partitionBy("query").orderBy("distance", "neighbour")
        best = best.union(found).distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        best = materialize(best)
        covered = SEGMENTS * (radius + 1) - 1
        reached = best.where(F.col("distance") <= covered).groupBy("query").count().where(F.col("count") >= min(k, there - 1)).select("query")
        if radius == SEGMENT_BITS or there <= 1:
            reached = open_.select("query")
        reached = materialize(reached)
        done = done.union(best.join(reached, "query", "left_semi").select("query", "neighbour", "distance"))
        open_ = materialize(open_.join(reached, "query", "left_anti"))
        best = best.join(reached, "query", "left_anti").select("query", "neighbour", "distance")
        if open_.isEmpty():
            break
    by_distance = Window.partitionBy("query").orderBy("distance", "neighbour")
    return done.select("query", F.row_number().over(by_distance).alias("rank"), "neighbour", "distance")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest sign codes of every fiftieth embedding among all embeddings."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(rows, rows.where(F.col("id") % 50 == 0))
