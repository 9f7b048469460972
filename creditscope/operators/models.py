"""Models fitted as Spark jobs: logit, exact Gini trees, a forest, k-means.

Wherever the model depends on rows only through (value, label) counts, rows
are collapsed first and weighted, which gives the identical fit:

* the logit's likelihood is a sum over rows, so weighted distinct
  (balance, label) pairs give the same estimates, errors and deviance;
* the tree's split search needs only class counts per distinct value;
* k-means on weighted distinct vectors has the same objective.

* the forest's bootstrap is drawn per (tree, value, class) as Poisson(count),
  the distribution of per-row Poisson(1) draws, and its unpruned trees are
  read off the weighted distinct values.
"""

from __future__ import annotations

from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from creditscope.functions.tails import normal_two_sided
from creditscope.operators.ordered import running_totals
from creditscope.operators.sizing import join_small, materialize

Z_975 = 1.959964


def fit_weighted_logit(
    data: DataFrame, weight: str, max_iter: int, tol: float
) -> tuple[GeneralizedLinearRegressionModel, list[float], float, float]:
    """Unpenalised logit of ``label`` on ``features`` where a row stands for ``weight`` rows.

    MLlib starts a row of weight w at the probability (w * label + 0.5) / (w + 1).  For
    heavy rows that is next to 0 or 1, from where its Newton steps diverge.  So the
    weights are divided by the largest one: the estimates stay the same, and errors and
    deviances are scaled back.

    Returns the model, the standard errors (intercept last), the deviance and the
    deviance of the intercept-only model.  Raises ``RuntimeError`` without convergence.
    """
    unit = data.agg(F.max(weight)).first()[0] or 1.0
    glr = GeneralizedLinearRegression(
        family="binomial", link="logit", maxIter=max_iter, tol=tol, regParam=0.0, weightCol=weight
    )
    model = glr.fit(data.withColumn(weight, F.col(weight) / F.lit(unit)))
    s = model.summary
    if s.numIterations >= max_iter:
        raise RuntimeError(f"the logit has not converged after {max_iter} iterations")
    errors = [float(e) / unit**0.5 for e in s.coefficientStandardErrors]
    return model, errors, s.deviance * unit, s.nullDeviance * unit


def logistic_regression(
    df: DataFrame, feature: str, label: str, max_iter: int = 100
) -> tuple[GeneralizedLinearRegressionModel, DataFrame]:
    """Unpenalised logit of ``label`` on ``feature`` with intercept.

    Returns the fitted model and a coefficient table: term, estimate,
    std_error, z, p_value, ci_low, ci_high, n, log_likelihood and pseudo_r2
    (1 - LL / LL of the intercept-only model).
    """
    weighted = materialize(
        df.where(F.col(feature).isNotNull() & F.col(label).isNotNull())
        .groupBy(feature, label)
        .agg(F.count(F.lit(1)).cast("double").alias("_w"))
        .select(
            array_to_vector(F.array(F.col(feature).cast("double"))).alias("features"),
            F.col(label).cast("double").alias("label"),
            "_w",
        )
    )
    model, se, deviance, null_deviance = fit_weighted_logit(weighted, "_w", max_iter, tol=1e-10)
    n = int(weighted.agg(F.sum("_w")).first()[0])
    ll = -deviance / 2.0
    ll0 = -null_deviance / 2.0
    rows = [
        ("intercept", float(model.intercept), se[-1]),
        (feature, float(model.coefficients[0]), se[0]),
    ]
    spark = df.sparkSession
    table = spark.createDataFrame(rows, "term string, estimate double, std_error double")
    z = F.col("estimate") / F.col("std_error")
    return model, table.select(
        "term",
        "estimate",
        "std_error",
        z.alias("z"),
        normal_two_sided(z).alias("p_value"),
        (F.col("estimate") - F.lit(Z_975) * F.col("std_error")).alias("ci_low"),
        (F.col("estimate") + F.lit(Z_975) * F.col("std_error")).alias("ci_high"),
        F.lit(n).cast("long").alias("n"),
        F.lit(ll).alias("log_likelihood"),
        F.lit(1.0 - ll / ll0 if ll0 else None).cast("double").alias("pseudo_r2"),
    )


def logistic_probability(model, df: DataFrame, feature: str) -> DataFrame:
    """``df`` with the fitted probability of the positive class in ``probability``."""
    b0, b1 = float(model.intercept), float(model.coefficients[0])
    eta = F.lit(b0) + F.lit(b1) * F.col(feature).cast("double")
    return df.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-eta)))


def _node_of(x: Column, splits: dict[int, float], depth: int) -> Column:
    """Node id after descending ``depth`` levels of the splits found so far (``<=`` goes left)."""
    node: Column = F.lit(1)
    if not splits:
        return node
    keys, vals = zip(*sorted(splits.items()))
    thr = F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(float(v)) for v in vals]))
    for _ in range(depth):
        t = F.element_at(thr, node)
        node = F.when(t.isNull(), node).otherwise(node * 2 + F.when(x > t, F.lit(1)).otherwise(F.lit(0)))
    return node


def tree_thresholds(df: DataFrame, feature: str, label: str, max_depth: int = 3) -> DataFrame:
    """Exact Gini classification tree on one feature, read as thresholds; one row per node.

    A node below ``max_depth`` with two or more distinct values and both classes
    splits at the midpoint between adjacent distinct values that minimises the
    size-weighted Gini impurity of its children (ties to the lowest threshold).
    Columns: node_id, depth, is_leaf, threshold, clients, defaulters, gini.
    """
    base = materialize(
        df.where(F.col(feature).isNotNull() & F.col(label).isNotNull())
        .groupBy(feature)
        .agg(F.count(F.lit(1)).alias("c"), F.sum(F.col(label).cast("long")).alias("pos"))
    )
    x = F.col(feature).cast("double")
    splits: dict[int, float] = {}
    node_rows: list[tuple] = []
    for depth in range(max_depth + 1):
        level = base.withColumn("node", _node_of(x, splits, depth)).where(
            (F.col("node") >= F.lit(2**depth)) & (F.col("node") < F.lit(2 ** (depth + 1)))
        )
        level = materialize(level)
        stats = level.groupBy("node").agg(
            F.sum("c").alias("n"), F.sum("pos").alias("p"), F.count(F.lit(1)).alias("distinct")
        ).collect()
        if not stats:
            break
        splittable = [
            r["node"] for r in stats if depth < max_depth and r["distinct"] >= 2 and 0 < r["p"] < r["n"]
        ]
        found: dict[int, float] = {}
        if splittable:
            cand = level.where(F.col("node").isin(splittable))
            runs = running_totals(cand, feature, ["c", "pos"], by=["node"])
            tot = cand.groupBy("node").agg(F.sum("c").alias("tn"), F.sum("pos").alias("tp"))
            runs = runs.join(F.broadcast(tot), on="node", how="inner").where(F.col("cum_c") < F.col("tn"))
            nl = F.col("cum_c").cast("double")
            pl = F.col("cum_pos").cast("double")
            nr = F.col("tn") - nl
            pr = F.col("tp") - pl
            gain = (pl * pl + (nl - pl) * (nl - pl)) / nl + (pr * pr + (nr - pr) * (nr - pr)) / nr
            best = runs.groupBy("node").agg(
                F.min_by(F.col(feature), F.struct(-gain, F.col(feature))).alias("v")
            )
            nxt = level.join(F.broadcast(best), on="node", how="inner").where(F.col(feature) > F.col("v"))
            mids = nxt.groupBy("node", "v").agg(F.min(feature).alias("w")).collect()
            for r in mids:
                found[int(r["node"])] = (float(r["v"]) + float(r["w"])) / 2.0
        for r in stats:
            nid = int(r["node"])
            n, p = int(r["n"]), int(r["p"])
            frac = p / n
            node_rows.append(
                (nid, depth, nid not in found, found.get(nid), n, p, 1.0 - frac * frac - (1 - frac) * (1 - frac))
            )
        splits.update(found)
        if not found:
            break
    schema = "node_id int, depth int, is_leaf boolean, threshold double, clients bigint, defaulters bigint, gini double"
    return df.sparkSession.createDataFrame(node_rows, schema)


def _met(split: dict) -> Column:
    """Whether a row meets the condition of a split; a null value does not."""
    value = F.col(split["column"])
    met = value <= F.lit(split["threshold"]) if split["level"] is None else value == F.lit(split["level"])
    return F.coalesce(met, F.lit(False))


def profile_tree(df: DataFrame, label: str, numbers: list[str], levels: dict[str, list[str] | None], max_depth: int = 3) -> DataFrame:
    """Exact Gini classification tree on several columns at once; one row per node.

    A condition is ``number <= t``, with t halfway between neighbouring distinct values
    of the node, or ``text = v`` for each value of the columns in ``levels``, or for the listed ones
    only.  Rows of node k that meet it go to node 2k, the others to 2k + 1.  A node
    below ``max_depth`` with both classes takes the condition with the least
    size-weighted impurity that leaves rows on both sides; equal minima go to the
    first column, then to the lowest t or v.  Rows count from ``df`` without nulls in ``numbers``.

    Every level sums up counts by node, column and value, so a level costs the same number
    of passes whatever the number of conditions.
    Columns: node_id, depth, split_column, threshold, level, clients, defaulters, gini.
    """
    columns = [*numbers, *levels]
    rows = df.where(F.col(label).isNotNull()).dropna(subset=numbers)
    rows = materialize(rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("c"), F.sum(F.col(label).cast("long")).alias("pos")).withColumn("node", F.lit(1)))
    values = []
    for i, name in enumerate(columns):
        number = F.col(name).cast("double") if name in numbers else F.lit(None).cast("double")
        text = F.lit(None).cast("string") if name in numbers else F.col(name)
        values.append(F.struct(F.lit(i).alias("column"), number.alias("number"), text.alias("text")))
    nodes, splits = [], {}
    for depth in range(max_depth + 1):
        totals = rows.where(F.col("node") >= 2**depth).groupBy("node").agg(F.sum("c").alias("tn"), F.sum("pos").alias("tp"))
        found = {r["node"]: (r["tn"], r["tp"]) for r in totals.collect()}  # at most 2**depth rows
        nodes += [(k, depth, n, p) for k, (n, p) in found.items()]
        open_ = [k for k, (n, p) in found.items() if depth < max_depth and 0 < p < n]
        if not open_:
            break
        tried = rows.where(F.col("node").isin(open_)).select("node", "c", "pos", F.inline(F.array(*values)))
        tried = materialize(tried.groupBy("node", "column", "number", "text").agg(F.sum("c").alias("c"), F.sum("pos").alias("pos")))
        below = running_totals(tried.where("number is not null"), "number", ["c", "pos"], by=["node", "column"])
        below = below.select("node", "column", "number", "text", F.col("cum_c").alias("nl"), F.col("cum_pos").alias("pl"))
        listed = [F.col("text").isin(v) & (F.col("column") == columns.index(name)) if v else F.col("column") == columns.index(name) for name, v in levels.items()]
        equal = tried.where(F.col("text").isNotNull() & reduce(Column.__or__, listed, F.lit(False)))
        sides = below.unionByName(equal.withColumnsRenamed({"c": "nl", "pos": "pl"})).join(F.broadcast(totals), "node").where("nl < tn")
        nl, pl = F.col("nl").cast("double"), F.col("pl").cast("double")
        nr, pr = F.col("tn") - nl, F.col("tp") - pl
        gain = (pl * pl + (nl - pl) * (nl - pl)) / nl + (pr * pr + (nr - pr) * (nr - pr)) / nr
        best = sides.groupBy("node").agg(F.min(F.struct((-gain).alias("g"), "column", "number", "text")).alias("b")).select("node", "b.column", F.col("b.number").alias("low"), "b.text")
        after = tried.join(F.broadcast(best.drop("text")), ["node", "column"]).where("number > low").groupBy("node").agg(F.min("number").alias("high"))
        new = {}
        for r in best.join(after, "node", "left").collect():  # one row for each node that splits
            middle = None if r["low"] is None else (r["low"] + r["high"]) / 2
            new[r["node"]] = {"column": columns[r["column"]], "threshold": middle, "level": r["text"]}
        if not new:
            break
        splits |= new
        moved = F.col("node")
        for k, split in new.items():
            moved = F.when(F.col("node") == k, F.when(_met(split), 2 * k).otherwise(2 * k + 1)).otherwise(moved)
        rows = materialize(rows.withColumn("node", moved))
    table = []
    for k, depth, n, p in nodes:
        split = splits.get(k, {"column": None, "threshold": None, "level": None})
        table.append((k, depth, split["column"], split["threshold"], split["level"], n, p, 1 - (p / n) ** 2 - (1 - p / n) ** 2))
    return df.sparkSession.createDataFrame(table, "node_id int, depth int, split_column string, threshold double, level string, clients long, defaulters long, gini double")


@F.pandas_udf(LongType())
def _poisson_counts(counts: pd.Series, uniform: pd.Series) -> pd.Series:
    """The Poisson quantile of each uniform number, for a mean of ``counts``.

    Means above 64 use the normal quantile with a correction for skew.
    """
    mean, u = counts.to_numpy(np.float64), uniform.to_numpy()
    out = np.zeros(len(mean), np.int64)
    small = mean <= 64
    chance = np.exp(-mean[small])
    reached, k = chance.copy(), 0
    open_ = u[small] > reached
    while open_.any() and k < 256:
        k += 1
        chance = chance * mean[small] / k
        reached += chance
        out[np.flatnonzero(small)[open_]] = k
        open_ &= u[small] > reached
    z = np.array([NormalDist().inv_cdf(min(max(v, 1e-15), 1 - 1e-15)) for v in u[~small]])
    out[~small] = np.maximum(0, np.rint(mean[~small] + np.sqrt(mean[~small]) * z + (z**2 - 1) / 6))
    return pd.Series(out)


def _nearest_shares(values: DataFrame, points: DataFrame, trees: int) -> DataFrame:
    """``x`` and ``probability`` for each ``x`` of ``points``: the mean over trees of the nearest value's share.

    ``values`` holds the values in each tree's sample (t, x, share).  A point
    halfway between two of them belongs to the lower one.  The windows hold one
    row per distinct value of a tree, however many rows the table has.
    """
    asked = points.select("x", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("t"))
    both = values.select("t", "x", "share").unionByName(asked.withColumn("share", F.lit(None).cast("double")))
    known = F.when(F.col("share").isNotNull(), F.struct("x", "share"))
    up, down = Window.partitionBy("t").orderBy("x"), Window.partitionBy("t").orderBy(F.col("x").desc())
    both = both.withColumn("low", F.last(known, ignorenulls=True).over(up)).withColumn("high", F.last(known, ignorenulls=True).over(down))
    is_low = F.col("high").isNull() | (F.col("x") - F.col("low.x") <= F.col("high.x") - F.col("x"))
    share = F.when(is_low, F.col("low.share")).otherwise(F.col("high.share"))
    return both.where(F.col("share").isNull()).groupBy("x").agg(F.avg(share).alias("probability"))


def bagged_forest(
    train: DataFrame,
    feature: str,
    label: str,
    score: DataFrame | None = None,
    trees: int = 100,
    seed: int = 42,
    folder: str | None = None,
    bootstrap: bool = True,
) -> DataFrame:
    """Random forest of unpruned Gini trees on one numeric feature; returns (feature, probability).

    Each tree sees a bootstrap sample of the training rows: rows collapse to
    (value, class, count) and each tree draws Poisson(count) copies per group,
    which has the same distribution as drawing every row with Poisson(1)
    weight.  A draw depends on the seed, tree, value and class alone, not on the
    partitioning.

    A tree without a depth limit on one feature ends in leaves that each hold
    one value of its sample, or several of the same pure class, and it cuts
    halfway between neighbours.  So its answer at any value is the class-1 share
    of the nearest value in the sample, and no tree has to be grown.  Trees with
    an empty sample do not count.

    When ``folder`` is given the model (tree, value, share) is written there.
    ``bootstrap=False`` gives every tree all rows once.
    """
    x = F.col(feature).cast("double")
    counts = materialize(
        train.where(F.col(feature).isNotNull() & F.col(label).isNotNull())
        .groupBy(x.alias("x"), F.col(label).cast("int").alias("y"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    draws = counts.select(F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("t"), "x", "y", "c")
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "t", "x", "y"), 11) / F.lit(2.0**53)
    draws = draws.withColumn("w", _poisson_counts("c", uniform) if bootstrap else F.col("c"))
    values = draws.groupBy("t", "x").agg(F.sum("w").alias("n"), (F.sum(F.col("w") * F.col("y"))).alias("pos"))
    values = materialize(values.where("n > 0").select("t", "x", (F.col("pos") / F.col("n")).alias("share")))
    if folder is not None:
        values.write.mode("errorifexists").parquet(f"{folder}/values")
    points = counts.select("x")
    if score is not None:
        points = points.unionByName(score.where(F.col(feature).isNotNull()).select(x.alias("x")))
    return _nearest_shares(values, points.distinct(), trees).withColumnRenamed("x", feature)


def forest_scores(values: DataFrame, df: DataFrame, feature: str, trees: int = 100) -> DataFrame:
    """Score ``df`` with the ``values`` that ``bagged_forest`` wrote: ``probability`` per row, null for a null feature."""
    x = F.col(feature).cast("double")
    points = df.where(F.col(feature).isNotNull()).select(x.alias("x")).distinct()
    probs = _nearest_shares(values, points, trees).withColumnRenamed("x", "_value")
    return join_small(df.withColumn("_value", x), materialize(probs), on="_value", how="left").drop("_value")


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Precision, recall, F1 and support per class '0' and '1', accuracy, macro and weighted averages.

    0/0 gives 0.  One small aggregate of the four confusion counts feeds all rows.
    """
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    m = df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )

    def div(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    f1 = div(F.lit(2.0) * p1 * r1, p1 + r1)
    f0 = div(F.lit(2.0) * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    acc = div(tp + tn, total)

    def row(name: str, prec: Column, rec: Column, f: Column, sup: Column) -> Column:
        return F.struct(
            F.lit(name).alias("row_name"), prec.alias("precision"), rec.alias("recall"), f.alias("f1"),
            sup.cast("long").alias("support"),
        )

    def wavg(a: Column, b: Column) -> Column:
        return div(a * s0 + b * s1, total)

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", acc, acc, acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), total),
    )
    return m.select(F.inline(rows))


def cumulative_gain(df: DataFrame, score: str, label: str, count: Column | None = None) -> DataFrame:
    """Gain curve by descending score, one row per distinct score (ties reviewed together).

    With ``count`` a row of ``df`` stands for that many rows, of which ``label`` are positive.

    rank, score, rows_reviewed, positives_found, share_reviewed, share_found.
    """
    per = materialize(
        df.where(F.col(score).isNotNull())
        .groupBy(score)
        .agg(F.sum(F.lit(1) if count is None else count).alias("c"), F.sum(F.col(label).cast("long")).alias("pos"))
        .withColumn("_neg", -F.col(score).cast("double"))
        .withColumn("one", F.lit(1))
    )
    runs = running_totals(per, "_neg", ["c", "pos", "one"])
    tot = per.agg(F.sum("c").alias("n"), F.sum("pos").alias("p"))
    n, p = tot.select("n").scalar(), tot.select("p").scalar()
    return runs.select(
        F.col("cum_one").cast("int").alias("rank"),
        F.col(score).cast("double").alias("score"),
        F.col("cum_c").cast("long").alias("rows_reviewed"),
        F.col("cum_pos").cast("long").alias("positives_found"),
        (F.col("cum_c") / n.cast("double")).alias("share_reviewed"),
        F.when(p > 0, F.col("cum_pos") / p.cast("double")).alias("share_found"),
    )


@F.udf(VectorUDT())
def _sparse(size: int, entries: list) -> SparseVector:
    return Vectors.sparse(size, [(e["place"], e["value"]) for e in entries])


def sparse_vectors(df: DataFrame, entries: Column, size: Column, features: str = "features") -> DataFrame:
    """``df`` with ``features`` as sparse vectors of ``size`` numbers and ``entries``, their (place, value) pairs.

    Places count from 0.  The k-means functions below read the pairs, so a vector costs
    as much as it has numbers other than zero, however many levels its columns have.
    """
    return materialize(df.withColumn("entries", entries).withColumn(features, _sparse(size, F.col("entries"))))


def _points(vectors: DataFrame, features: str) -> DataFrame:
    """``vectors`` with ``entries``; arrays of numbers become sparse vectors first."""
    if "entries" in vectors.columns:
        return vectors
    pairs = F.transform(F.col(features), lambda x, i: F.struct(i.alias("place"), x.cast("double").alias("value")))
    return sparse_vectors(vectors, F.filter(pairs, lambda e: e["value"] != 0), F.size(features), features)


def _sq_dist(entries: Column, centre: list[float]) -> Column:
    # One text literal keeps the plan small however long the vectors are.
    c = F.split(F.lit(",".join(repr(float(v)) for v in centre)), ",").cast("array<double>")
    square = float(sum(float(v) ** 2 for v in centre))
    total = F.aggregate(entries, F.lit(square), lambda acc, e: acc + e["value"] * (e["value"] - F.get(c, e["place"]) * 2))
    return F.greatest(total, F.lit(0.0))


def nearest(entries: Column, centres: list[list[float]]) -> tuple[Column, Column]:
    """(index of the nearest centre, lowest index on ties; squared distance to it)."""
    best = F.array_min(
        F.array(*[F.struct(_sq_dist(entries, c).alias("d"), F.lit(j).alias("j")) for j, c in enumerate(centres)])
    )
    return best["j"], best["d"]


def total_sum_of_squares(vectors: DataFrame, features: str = "features", weight: str = "w") -> float:
    """Weighted squared distance of every vector to the weighted mean vector (k-means cost at k = 1)."""
    points = _points(vectors, features)
    mean = points.select(Summarizer.mean(F.col(features), F.col(weight))).first()[0]
    return float(points.agg(F.sum(F.col(weight) * _sq_dist(F.col("entries"), mean.toArray()))).first()[0])


def kmeans_cost(vectors: DataFrame, k: int, seed: int = 42, features: str = "features", weight: str = "w") -> float:
    """Weighted within-cluster sum of squares of an MLlib k-means clustering (k-means|| start)."""
    data = _points(vectors, features).select(features, weight)
    return float(KMeans(k=k, seed=seed, featuresCol=features, weightCol=weight).fit(data).summary.trainingCost)


def kmeans_fit(
    vectors: DataFrame, k: int, seed: int = 42, features: str = "features", weight: str = "w"
) -> tuple[list[list[float]], float]:
    """k-means on weighted vectors: MLlib's k-means|| start and iterations, then Lloyd rounds to a fixpoint.

    The extra rounds go on until no vector changes cluster, so every vector is at
    least as close to its own cluster's mean as to any other mean.  Each round
    lowers the cost, so they end; a round that does not lower it has only moved
    vectors halfway between two means.  An empty cluster is re-seeded with the
    vector farthest from its centre.  Returns the centres and the cost.
    """
    points = _points(vectors, features).select(features, "entries", weight)
    model = KMeans(k=k, seed=seed, featuresCol=features, weightCol=weight, maxIter=50, tol=1e-9).fit(points)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    centres += [centres[-1]] * (k - len(centres))  # fewer distinct vectors than clusters
    prev: list[list[float]] | None = None
    least = float("inf")
    while True:
        j, d = nearest(F.col("entries"), centres)
        moved = F.lit(1) if prev is None else (nearest(F.col("entries"), prev)[0] != j).cast("int")
        assigned = points.select(F.col(features), F.col(weight), j.alias("j"), d.alias("d"), moved.alias("moved"))
        agg = assigned.groupBy("j").agg(
            Summarizer.mean(F.col(features), F.col(weight)).alias("mean"),
            F.sum(F.col(weight) * F.col("d")).alias("cost"),
            F.max_by(F.col(features), F.col("d")).alias("far"),
            F.max("d").alias("far_d"),
            F.sum("moved").alias("moved"),
        ).collect()
        cost = float(sum(r["cost"] for r in agg))
        if sum(r["moved"] for r in agg) == 0 or cost >= least:
            return centres, cost
        if prev is not None:
            least = cost
        means = {int(r["j"]): r["mean"].toArray().tolist() for r in agg}
        far = max(agg, key=lambda r: r["far_d"])["far"].toArray().tolist()
        prev, centres = centres, [means.get(i, far) for i in range(k)]
