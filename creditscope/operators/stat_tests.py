"""Statistical tests and effect sizes, computed from aggregates.

Rank statistics never sort rows globally: rows collapse to (value, group,
count), mid-ranks come from the bucketed running totals of
``creditscope.operators.ordered``, and every test then reduces to sums over a
table no larger than the number of distinct values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditscope.functions.tails import chi2_upper_tail, normal_two_sided
from creditscope.operators.ordered import running_totals
from creditscope.operators.sizing import materialize


def chi_square(cells: DataFrame, a: str, b: str, count: str = "clients") -> DataFrame:
    """Pearson chi-square test of independence on long-form counts: n, statistic, dof, p_value.

    Levels whose total is 0 are dropped; with one degree of freedom each
    |O - E| is first reduced by 0.5 (not below 0), the Yates correction.
    """
    live = cells.where(F.col(count) > 0)
    rows = live.groupBy(a).agg(F.sum(count).alias("_ra"))
    cols = live.groupBy(b).agg(F.sum(count).alias("_cb"))
    n = live.agg(F.sum(count).alias("n")).select("n").scalar()
    ka = rows.agg(F.count(F.lit(1)).alias("k")).select("k").scalar()
    kb = cols.agg(F.count(F.lit(1)).alias("k")).select("k").scalar()
    dof = (ka - 1) * (kb - 1)
    # Every (row level, column level) pair is a cell; absent cells have O = 0.
    levels_a = rows.select(a, "_ra")
    levels_b = cols.select(F.collect_list(F.struct(F.col(b).alias("lvl"), F.col("_cb").alias("tot"))).alias("_bs"))
    cells_full = levels_a.select(
        a, "_ra", F.explode(levels_b.select("_bs").scalar()).alias("_b")
    ).select(a, "_ra", F.col("_b.lvl").alias(b), F.col("_b.tot").alias("_cb"))
    obs = cells_full.join(live.select(a, b, count), on=[a, b], how="left").withColumn(
        "_o", F.coalesce(F.col(count), F.lit(0)).cast("double")
    )
    expected = F.col("_ra").cast("double") * F.col("_cb").cast("double") / n.cast("double")
    diff = F.abs(F.col("_o") - expected)
    diff = F.when(dof == 1, F.greatest(diff - F.lit(0.5), F.lit(0.0))).otherwise(diff)
    stat = obs.agg(F.sum(diff * diff / expected).alias("statistic"))
    return stat.select(
        n.cast("long").alias("n"),
        F.col("statistic"),
        dof.cast("int").alias("dof"),
        chi2_upper_tail(F.col("statistic"), dof).alias("p_value"),
    )


def odds_ratios(tiers: DataFrame, order: str, positives: str, negatives: str) -> DataFrame:
    """odds = positives / negatives per tier; odds_ratio = odds over the next higher tier's; ratio_pct."""
    w = Window.orderBy(order)
    odds = F.try_divide(F.col(positives).cast("double"), F.col(negatives).cast("double"))
    out = tiers.withColumn("odds", odds)
    nxt = F.lead("odds").over(w)
    out = out.withColumn("odds_ratio", F.when(nxt != 0, F.col("odds") / nxt))
    return out.withColumn("ratio_pct", (F.col("odds_ratio") - F.lit(1.0)) * F.lit(100.0))


def rank_summary(df: DataFrame, value: str, group: str) -> tuple[DataFrame, DataFrame]:
    """Mid-rank summary per group: (per-group n and rank sum, one-row totals N and tie term T).

    Nulls in value or group are dropped first.
    """
    vc = materialize(
        df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
        .groupBy(value, group)
        .agg(F.count(F.lit(1)).alias("c"))
    )
    vt = vc.groupBy(value).agg(F.sum("c").alias("t"))
    ranked = running_totals(vt, value, ["t"]).select(
        value, "t", (F.col("before_t") + (F.col("t") + F.lit(1)) / F.lit(2.0)).alias("midrank")
    )
    joined = vc.join(ranked.select(value, "midrank"), on=value, how="inner")
    groups = joined.groupBy(group).agg(
        F.sum("c").alias("n"), F.sum(F.col("c") * F.col("midrank")).alias("rank_sum")
    )
    t = F.col("t").cast("double")
    totals = vt.agg(F.sum("t").alias("N"), F.sum(t * t * t - t).alias("T"))
    return groups, totals


def kruskal_wallis(df: DataFrame, value: str, group: str) -> DataFrame:
    """Kruskal-Wallis H with tie correction: n, groups, h, dof, p_value (chi-square tail)."""
    groups, totals = rank_summary(df, value, group)
    big_n, tie = [totals.select(c).scalar() for c in ("N", "T")]
    nd = big_n.cast("double")
    s = groups.agg(
        F.sum(F.col("rank_sum") * F.col("rank_sum") / F.col("n")).alias("s"),
        F.count(F.lit(1)).alias("k"),
    )
    h = (F.lit(12.0) / (nd * (nd + 1)) * F.col("s") - F.lit(3.0) * (nd + 1)) / (
        F.lit(1.0) - tie / (nd * nd * nd - nd)
    )
    return s.select(
        big_n.cast("long").alias("n"),
        F.col("k").cast("int").alias("groups"),
        h.alias("h"),
        (F.col("k") - 1).cast("int").alias("dof"),
    ).withColumn("p_value", chi2_upper_tail(F.col("h"), F.col("dof")))


def dunn_test(df: DataFrame, value: str, group: str, order: list[str] | None = None, alpha: float = 0.05) -> DataFrame:
    """Dunn's pairwise rank test, Bonferroni adjusted: segment_a, segment_b, z, p_raw, p_adjusted, significant.

    Pairs are built inside one row from the k-row rank summary (k groups give
    k(k - 1)/2 pairs), ordered by ``order`` when given, else by group value.
    """
    groups, totals = rank_summary(df, value, group)
    big_n, tie = [totals.select(c).scalar() for c in ("N", "T")]
    nd = big_n.cast("double")
    if order:
        pos = F.array_position(F.array(*[F.lit(o) for o in order]), F.col(group))
    else:
        pos = F.dense_rank().over(Window.orderBy(group))
    summary = groups.select(
        pos.cast("int").alias("pos"),
        F.col(group).cast("string").alias("name"),
        F.col("n").cast("double").alias("n"),
        (F.col("rank_sum") / F.col("n")).alias("mean_rank"),
    )
    arr = summary.agg(F.array_sort(F.collect_list(F.struct("pos", "name", "n", "mean_rank"))).alias("g"))
    k = F.size(F.col("g"))
    pairs = arr.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("g"),
                    lambda x, i: F.transform(
                        F.slice(F.col("g"), i + 2, F.greatest(k - i - 1, F.lit(0))),
                        lambda y: F.struct(x.alias("a"), y.alias("b")),
                    ),
                )
            )
        ).alias("p"),
        (k * (k - 1) / 2).alias("m"),
    )
    var = nd * (nd + 1) / F.lit(12.0) - tie / (F.lit(12.0) * (nd - 1))
    z = F.abs(F.col("p.a.mean_rank") - F.col("p.b.mean_rank")) / F.sqrt(
        var * (F.lit(1.0) / F.col("p.a.n") + F.lit(1.0) / F.col("p.b.n"))
    )
    out = pairs.select(
        F.col("p.a.name").alias("segment_a"), F.col("p.b.name").alias("segment_b"), z.alias("z"), "m"
    ).withColumn("p_raw", normal_two_sided(F.col("z")))
    out = out.withColumn("p_adjusted", F.least(F.lit(1.0), F.col("p_raw") * F.col("m")))
    return out.withColumn("significant", F.col("p_adjusted") < F.lit(alpha)).drop("m")


def two_proportion_z(counts: DataFrame, group: str, first: str, second: str, positives: str, total: str) -> DataFrame:
    """Pooled two-proportion z-test of ``first`` against ``second``: sizes, rates, z, p_value."""
    one = counts.agg(
        *[
            F.max(F.when(F.col(group) == g, F.col(c))).alias(f"{c}_{i}")
            for i, g in enumerate((first, second))
            for c in (positives, total)
        ]
    )
    n1 = F.coalesce(F.col(f"{total}_0"), F.lit(0)).cast("double")
    n2 = F.coalesce(F.col(f"{total}_1"), F.lit(0)).cast("double")
    x1 = F.coalesce(F.col(f"{positives}_0"), F.lit(0)).cast("double")
    x2 = F.coalesce(F.col(f"{positives}_1"), F.lit(0)).cast("double")
    p = F.try_divide(x1 + x2, n1 + n2)
    se = F.sqrt(p * (F.lit(1.0) - p) * (F.lit(1.0) / n1 + F.lit(1.0) / n2))
    valid = (n1 > 0) & (n2 > 0) & (p > 0) & (p < 1)
    z = F.when(valid, (x1 / n1 - x2 / n2) / se)
    return one.select(
        n1.cast("long").alias("n_1"),
        F.try_divide(x1, n1).alias("rate_1"),
        n2.cast("long").alias("n_2"),
        F.try_divide(x2, n2).alias("rate_2"),
        z.alias("z"),
    ).withColumn("p_value", normal_two_sided(F.col("z")))


def change_point(
    df: DataFrame, order: str, y: str, jump: int = 5, min_size: int = 2
) -> DataFrame:
    """The single split of rows ordered by (``order``, ``y``) that minimises within-segment squared error.

    Candidates are multiples of ``jump`` with min_size <= s <= n - min_size; the
    first s rows form the left segment and equal costs take the larger s.
    Within a run of rows sharing (order, y) the gain S_L^2/s + S_R^2/(n - s) is
    convex in s, so only the first and last candidate of each run can win: the
    search touches two candidates per distinct (order, y), never every row.
    Returns split_index, the ``order`` value of row s + 1, cost, left_mean and
    right_mean; no row when there is no candidate.
    """
    g = materialize(
        df.where(F.col(order).isNotNull() & F.col(y).isNotNull())
        .groupBy(order, y)
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("ys", F.col("c") * F.col(y).cast("double"))
        .withColumn("ysq", F.col("c") * F.col(y).cast("double") * F.col(y).cast("double"))
    )
    runs = running_totals(g, order, ["c", "ys"], tiebreak=[F.col(y).asc()])
    tot = g.agg(F.sum("c").alias("n"), F.sum("ys").alias("s"), F.sum("ysq").alias("q"))
    n, s_all, q_all = [tot.select(c).scalar() for c in ("n", "s", "q")]
    lo = F.greatest(F.col("before_c") + 1, F.lit(min_size))
    hi = F.least(F.col("cum_c"), n - F.lit(min_size))
    first = F.ceil(lo / F.lit(jump)) * F.lit(jump)
    last = F.floor(hi / F.lit(jump)) * F.lit(jump)
    cands = runs.where(first <= last).select(
        "before_c", "before_ys", y, F.explode(F.array_distinct(F.array(first, last))).alias("s")
    )
    s = F.col("s").cast("double")
    left = F.col("before_ys") + (s - F.col("before_c")) * F.col(y).cast("double")
    right = s_all - left
    cost = q_all - left * left / s - right * right / (n.cast("double") - s)
    scored = cands.select(
        F.col("s").cast("long").alias("split_index"),
        cost.alias("cost"),
        (left / s).alias("left_mean"),
        (right / (n.cast("double") - s)).alias("right_mean"),
    )
    best = scored.agg(
        F.min_by(F.struct("split_index", "cost", "left_mean", "right_mean"), F.struct(F.col("cost"), -F.col("split_index"))).alias("b")
    ).where(F.col("b").isNotNull()).select("b.*")
    split = best.select("split_index").scalar()
    after = runs.where((F.col("before_c") < split + 1) & (split + 1 <= F.col("cum_c"))).agg(
        F.min(order).alias("after")
    )
    return best.select(
        "split_index", after.select("after").scalar().alias(f"{order}_after"), "cost", "left_mean", "right_mean"
    )
