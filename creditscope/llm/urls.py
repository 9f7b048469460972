"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.llm.corpus import read_table
from creditscope.operators.sizing import join_small, materialize

#: Rules for the crawled pages: the host with its subdomains, below the path.
PAGE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*+)([^?#]*+)"
    whole = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(whole, parts, 1), ascii_uppercase, ascii_lowercase), F.regexp_extract(whole, parts, 2)


def expressions(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Host suffixes of up to ``labels`` labels, each with the path's prefixes of up to ``folders`` slashes."""
    names, parts = F.split(host, r"\."), F.split(path, "/")
    least = F.greatest(F.size(names) - labels + 1, F.lit(1))
    hosts = F.transform(F.sequence(least, F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    slashes = F.least(F.size(parts) - 1, F.lit(folders))
    prefixes = F.when(slashes > 0, F.transform(F.sequence(F.lit(1), F.greatest(slashes, F.lit(1))), lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))
    return F.flatten(F.transform(hosts, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))


def judge(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``key``, host, path, rule and verdict of each row of ``pages``.

    ``rules`` has the columns rule (host and path, such as ``example.com/ads/``;
    the path ends with a slash) and verdict (allow or block).  A rule covers its
    host with all subdomains, below its path.  The longest rule wins; block wins
    if one rule is listed with both verdicts.  Pages without a rule get null and
    the verdict ``otherwise``.  Repeated pages each keep their row.

    Rules and expressions meet on the first 32 bits of their SHA-256; the whole
    digest then confirms the match.  The rules are broadcast only if they
    measure small.
    """
    digest = lambda text: F.sha2(text, 256)
    listed = rules.select("rule", "verdict").dropna().distinct()
    listed = materialize(listed.withColumn("digest", digest(F.col("rule"))).withColumn("short", F.substring("digest", 1, 8)))
    bounds = listed.agg(
        F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))),
        F.max(F.length("rule") - F.length(F.replace("rule", F.lit("/")))),
        F.first(F.when(~F.col("rule").endswith("/"), F.col("rule")), ignorenulls=True),
    ).first()
    if bounds[2] is not None:
        raise ValueError(f"the path of a rule must end with a slash: {bounds[2]}")
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.col(key), host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("row"))
    said = F.explode_outer(expressions(F.col("host"), F.col("path"), bounds[0] or 0, bounds[1] or 0))
    tried = rows.select("*", said.alias("said")).withColumn("said", digest(F.col("said"))).withColumn("short", F.substring("said", 1, 8))
    met = join_small(tried, listed, "short", "left")
    fits = F.when(F.col("said") == F.col("digest"), F.struct(F.length("rule").alias("n"), F.col("verdict"), F.col("rule")))
    best = met.groupBy("row", key, "host", "path").agg(F.max(fits).alias("best"))
    return best.select(key, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page."""
    return judge(read_table(spark, folder, "pages"), spark.createDataFrame(PAGE_RULES, "rule string, verdict string"))
