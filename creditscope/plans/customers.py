"""Customer value scoring and k-means segmentation of the first extract.

Scoring drops negative balances, then balance outliers (fences on the
remaining rows), then bands balance at the 0.33 and 0.66 quantiles of the kept
rows: three dependent quantile passes, each a scalar subquery.  Clustering runs
on distinct feature vectors weighted by their row counts, which has the same
objective as clustering rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.functions.flags import is_yes, recode
from creditscope.functions.tiers import AGE_BANDS, age_band, band_order
from creditscope.operators.binning import with_quantile_bands
from creditscope.operators.models import kmeans_cost, kmeans_fit, nearest, sparse_vectors, total_sum_of_squares
from creditscope.operators.ordered import running_totals
from creditscope.operators.quantiles import drop_outliers, quartile_fences
from creditscope.operators.sizing import join_small, materialize
from creditscope.plans.common import FIRST, load, segment_order
from creditscope.session import run_folder

# Balance bands of the value score, lowest first.
BALANCE_CATEGORIES = ["low", "medium", "high"]
CATEGORY_COLUMNS = ["age_group", "job", "marital", "education", "balance_category"]
VECTOR_COLUMNS = ["total_score", *CATEGORY_COLUMNS]

# Spanish labels of the segment charts.
MARITAL_ES = {"married": "Casado", "single": "Soltero", "divorced": "Divorciado"}
JOB_ES = {
    "admin.": "Administrativo", "blue-collar": "Trabajador manual", "entrepreneur": "Empresario", "student": "Estudiante",
    "technician": "Técnico", "services": "Servicios", "management": "Gestión", "retired": "Jubilado",
    "self-employed": "Autónomo", "unemployed": "Desempleado", "housemaid": "Ama de casa", "unknown": "Desconocido",
}
EDUCATION_ES = {"primary": "Primaria", "secondary": "Secundaria", "tertiary": "Terciaria", "unknown": "Desconocido"}


def scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows with product_score, balance_category, balance_score, total_score and age_group."""
    raw = load(spark, data_dir, FIRST)
    positive = raw.where(F.col("balance") >= 0)
    kept = drop_outliers(positive, "balance", quartile_fences(positive, "balance"))
    banded = with_quantile_bands(kept, "balance", [0.33, 0.66], BALANCE_CATEGORIES, "balance_category", "balance_score")
    products = sum(is_yes(c).cast("int") for c in ("housing", "loan", "deposit"))
    return banded.select(
        "*",
        products.alias("product_score"),
        age_band(F.col("age"), closed="left").alias("age_group"),
    ).withColumn("total_score", F.col("product_score") + F.col("balance_score"))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value score per kept customer: products held plus the balance band score."""
    s = scored_customers(spark, data_dir)
    return s.select(
        "id", "balance", F.col("product_score").cast("int").alias("product_score"), "balance_category",
        F.col("balance_score").cast("int").alias("balance_score"), F.col("total_score").cast("int").alias("total_score"),
        "age_group",
    )


def _numbered_levels(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each distinct non-null value of ``cols`` (category, level) with its number from 0 in code-point order.

    Free text makes the number of levels grow with the data, so they stay in a
    table, ordered by their first six bytes and then by the whole value.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("level")) for c in cols])).alias("_p")
    levels = df.select(pairs).select("_p.*").where(F.col("level").isNotNull()).distinct()
    head = F.conv(F.rpad(F.substring(F.hex("level"), 1, 12), 12, "0"), 16, 10).cast("long")
    placed = running_totals(
        materialize(levels.select("*", head.alias("head"), F.lit(1).alias("one"))), "head", ["one"], [F.col("level").asc()], ["category"]
    )
    return materialize(placed.select("category", "level", F.col("before_one").cast("int").alias("number")))


def _with_level_numbers(scored: DataFrame) -> tuple[DataFrame, list[tuple[Column, int]]]:
    """``scored`` with the numbers of its text levels; for each category a row's level number from 0 and the number of levels."""
    text = ["job", "marital", "education"]
    numbered = _numbered_levels(scored, text)
    sizes = {r["category"]: r["count"] for r in numbered.groupBy("category").count().collect()}  # at most three rows
    out = scored
    for c in text:
        numbers = numbered.where(F.col("category") == c).select(F.col("level").alias(c), F.col("number").alias(f"_{c}"))
        out = join_small(out, numbers, c)
    return out, [
        (band_order(F.col("age_group"), AGE_BANDS) - 1, len(AGE_BANDS)),
        *[(F.col(f"_{c}"), sizes.get(c, 0)) for c in text],
        (band_order(F.col("balance_category"), BALANCE_CATEGORIES) - 1, len(BALANCE_CATEGORIES)),
    ]


def _indicators(number: Column, levels: int) -> Column:
    """0/1 for every level but the first: a stretch of one constant array, whose only 1 is in the middle."""
    if levels < 2:
        return F.array().cast("array<double>")
    zeros = F.array_repeat(F.lit(0.0), levels - 1)
    return F.slice(F.concat(zeros, F.array(F.lit(1.0)), zeros), levels + 1 - F.coalesce(number, F.lit(0)), levels - 1)


def with_features(scored: DataFrame) -> DataFrame:
    """Adds ``features``: total_score, then one 0/1 indicator per level except the first of each category."""
    out, categories = _with_level_numbers(scored)
    features = F.concat(F.array(F.col("total_score").cast("double")), *[_indicators(*c) for c in categories])
    return out.withColumn("features", features).select(*scored.columns, "features")


def customer_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vector per kept customer."""
    return with_features(scored_customers(spark, data_dir)).select("id", "features")


def _weighted_vectors(scored: DataFrame) -> DataFrame:
    """Each combination of score and categories once, with its features as a sparse vector and its number of rows ``w``."""
    groups = materialize(scored.groupBy(*VECTOR_COLUMNS).agg(F.count(F.lit(1)).cast("double").alias("w")))
    out, categories = _with_level_numbers(groups)

    def entry(place: Column, value: Column) -> Column:
        return F.struct(place.cast("int").alias("place"), value.cast("double").alias("value"))

    entries, size = [entry(F.lit(0), F.col("total_score"))], 1
    for number, levels in categories:
        entries.append(F.when(number >= 1, entry(number + (size - 1), F.lit(1))))
        size += max(levels - 1, 0)
    vectors = sparse_vectors(out, F.array_compact(F.array(*entries)), F.lit(size))
    return vectors.select(*groups.columns, "entries", "features")


def _elbow_costs(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    rows = [(1, total_sum_of_squares(vectors))]
    for k in range(2, 11):
        rows.append((k, kmeans_cost(vectors, k, seed=42)))
    return spark.createDataFrame(rows, "k int, cost double")


def kmeans_elbow_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1..10 (k = 1 is the total sum of squares)."""
    return _elbow_costs(spark, _weighted_vectors(materialize(scored_customers(spark, data_dir))))


def _prepared_customers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    scored = materialize(scored_customers(spark, data_dir))
    return scored, _weighted_vectors(scored)


def segment_customers(
    spark: SparkSession, data_dir: str, k: int = 4, prepared: tuple[DataFrame, DataFrame] | None = None
) -> tuple[DataFrame, list[list[float]]]:
    """Scored customers with ``cluster`` 0..k-1 numbered by ascending mean total_score, and the centres.

    Clusters are assigned once per combination of score and categories and
    joined back to the rows.  ``prepared`` passes scored rows and weighted
    vectors already built.
    """
    scored, vectors = prepared or _prepared_customers(spark, data_dir)
    centres, _ = kmeans_fit(vectors, k, seed=42)
    placed = vectors.withColumn("_j", nearest(F.col("entries"), centres)[0])
    mean = F.sum(F.col("total_score") * F.col("w")) / F.sum("w")
    ranked = sorted((r["m"], r["_j"]) for r in placed.groupBy("_j").agg(mean.alias("m")).collect())
    order = [j for _, j in ranked]
    cluster = (F.array_position(F.array(*[F.lit(j) for j in order]), F.col("_j")) - 1).cast("int")
    keys = [F.col(c).alias(f"_{c}") for c in VECTOR_COLUMNS]
    clusters = materialize(placed.select(*keys, "features", cluster.alias("cluster")))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in VECTOR_COLUMNS])
    return join_small(scored, clusters, same, "inner").drop(*[f"_{c}" for c in VECTOR_COLUMNS]), [centres[j] for j in order]


def kmeans_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four k-means segments of the scored customers; the centres are saved for later scoring."""
    assigned, centres = segment_customers(spark, data_dir, 4)
    folder = run_folder(spark, "kmeans_customer_segments")
    spark.createDataFrame([(i, c) for i, c in enumerate(centres)], "cluster int, centre array<double>").write.parquet(
        f"{folder}/centres"
    )
    return assigned.select("id", F.col("total_score").cast("int").alias("total_score"), "cluster")


def profile_clusters(assigned: DataFrame) -> DataFrame:
    """Mean score, mean and total balance, size and the modal value of five categories per cluster.

    Category modes break ties toward the first level: band order for the two
    bands (through their ordinals), code-point order for the text columns.
    """
    cat_ord = band_order(F.col("balance_category"), BALANCE_CATEGORIES)
    age_ord = band_order(F.col("age_group"), AGE_BANDS)
    g = assigned.groupBy("cluster").agg(
        F.avg("total_score").alias("avg_total_score"),
        F.avg("balance").alias("avg_balance"),
        F.sum("balance").cast("long").alias("total_balance"),
        F.count(F.lit(1)).alias("client_count"),
        F.mode(cat_ord, deterministic=True).alias("_cat"),
        F.mode(age_ord, deterministic=True).alias("_age"),
        F.mode("job", deterministic=True).alias("top_job"),
        F.mode("marital", deterministic=True).alias("top_marital"),
        F.mode("education", deterministic=True).alias("top_education"),
    )
    return g.select(
        F.col("cluster").cast("int").alias("cluster"), "avg_total_score", "avg_balance", "total_balance", "client_count",
        F.element_at(F.array(*[F.lit(v) for v in BALANCE_CATEGORIES]), F.col("_cat")).alias("top_balance_category"),
        F.element_at(F.array(*[F.lit(v) for v in AGE_BANDS]), F.col("_age")).alias("top_age_group"),
        "top_job", "top_marital", "top_education",
    )


def _product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored customers with the stand-in cluster: mortgage x loan segment 0..3."""
    return scored_customers(spark, data_dir).withColumn("cluster", (segment_order() - 1).cast("int"))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the four mortgage x loan groups of scored customers."""
    return profile_clusters(_product_clusters(spark, data_dir))


def composition(assigned: DataFrame, dims: list[str]) -> DataFrame:
    """Counts per dimension and non-null level of the cluster with the highest mean total score."""
    means = assigned.groupBy("cluster").agg(F.avg("total_score").alias("m"))
    top = means.agg(F.min_by(F.col("cluster"), F.struct(-F.col("m"), F.col("cluster"))).alias("c")).select("c").scalar()
    members = assigned.where(F.col("cluster") == top)
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("level")) for d in dims])
    long = members.select("cluster", F.explode(pairs).alias("_p")).select("cluster", "_p.dimension", "_p.level")
    return long.where(F.col("level").isNotNull()).groupBy("cluster", "dimension", "level").agg(
        F.count(F.lit(1)).alias("clients")
    )


def top_cluster_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age group, marital, education and job counts of the most valuable mortgage x loan group."""
    out = composition(_product_clusters(spark, data_dir), ["age_group", "marital", "education", "job"])
    return out.select(F.col("cluster").cast("int").alias("cluster"), "dimension", "level", "clients")


def top_value_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored customers of the job with the highest mean total score (ties to the lowest job)."""
    s = scored_customers(spark, data_dir)
    means = s.where(F.col("job").isNotNull()).groupBy("job").agg(F.avg("total_score").alias("m"))
    top = means.agg(F.min_by(F.col("job"), F.struct(-F.col("m"), F.col("job"))).alias("j")).select("j").scalar()
    return s.where(F.col("job") == top).select("id", "job", F.col("total_score").cast("int").alias("total_score"))


def balance_score_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted scatter points of balance against total score."""
    s = scored_customers(spark, data_dir)
    return s.groupBy("balance", F.col("total_score").cast("int").alias("total_score")).agg(
        F.count(F.lit(1)).alias("points")
    )


def customer_value_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole segmentation job: scores, features, elbow costs, four k-means segments, profiles, top segment.

    Writes the segment label per customer, the elbow costs and the top
    segment's composition to one run folder and returns the cluster profile.
    """
    folder = run_folder(spark, "customer_value_segmentation")
    prepared = _prepared_customers(spark, data_dir)
    assigned, centres = segment_customers(spark, data_dir, 4, prepared)
    assigned = materialize(assigned)
    assigned.select("id", "total_score", "cluster").write.parquet(f"{folder}/segments")
    _elbow_costs(spark, prepared[1]).write.parquet(f"{folder}/elbow")
    composition(assigned, ["age_group", "marital", "education", "job"]).write.parquet(f"{folder}/top_composition")
    profile_clusters(assigned).write.parquet(f"{folder}/profile")
    return spark.read.parquet(f"{folder}/profile")


def customer_segments_in_spanish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored customers with their segment, and marital status, job and education in Spanish for the charts."""
    assigned, _ = segment_customers(spark, data_dir, 4)
    spanish = {"marital": MARITAL_ES, "job": JOB_ES, "education": EDUCATION_ES}
    return assigned.select(
        "id", "balance", F.col("total_score").cast("int").alias("total_score"), "age_group", "cluster",
        *[recode(c, words).alias(c) for c, words in spanish.items()],
    )


def kmeans_stability_by_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and costs of the four segments for ten starting seeds: stable segments differ little."""
    _, vectors = _prepared_customers(spark, data_dir)
    rows = []
    for seed in range(10):
        centres, _ = kmeans_fit(vectors, 4, seed=seed)
        j, d = nearest(F.col("entries"), centres)
        w = F.col("w")
        clusters = vectors.select("total_score", "w", j.alias("j"), d.alias("d")).groupBy("j").agg(
            (F.sum(F.col("total_score") * w) / F.sum(w)).alias("score"), F.sum(w).alias("n"), F.sum(w * F.col("d")).alias("cost")
        ).collect()
        total = float(sum(r["cost"] for r in clusters))
        for number, r in enumerate(sorted(clusters, key=lambda r: (r["score"], r["j"]))):
            rows.append((seed, number, int(r["n"]), r["score"], r["cost"], total))
    return spark.createDataFrame(
        rows, "seed int, cluster int, client_count long, avg_total_score double, cluster_cost double, total_cost double"
    )
