"""Block and allow rules on URLs, matched by host suffix and path prefix.

Each URL expands into its host suffixes combined with its leading directories.
The expressions meet the rules in an equi-join on the first 32 bits of their
digests; full digests and the rest of the rule's path confirm a match, and the
longest rule wins.  All of it is DataFrame expressions, with one shuffle of one
row per page.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.operators.joins import broadcast_if_small
from tableforge.sources.retail import read_table

DEFAULT_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
                 ("org", "/fr/", "allow"))
DEFAULT_VERDICT = "allow"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` or for null."""
    rest = F.when(url.contains("://"), url.substr(F.locate("://", url) + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rules`` holds host, path and verdict.  A rule fits its host and all subdomains where the URL's
    path starts with the rule's path; the longest one wins, of equally long ones that with the longer
    host, then the last in text order.  Without a fitting rule, ``rule`` is null and the verdict is
    ``default``.  Rules with a null are left out.
    """
    known = rules.select(F.col("host").alias("_host"), F.col("path").alias("_path"), F.col("verdict").alias("_verdict")
                         ).dropna().distinct()
    folder = F.regexp_extract("_path", r"^(.*/)?", 0)
    known = known.withColumn("_full", _digest(F.concat("_host", folder))).withColumn("_short", F.substring("_full", 1, 8))
    # no rule fits more labels or directories than the deepest rule has
    deepest = known.agg(F.max(F.size(F.split("_host", r"\."))), F.max(F.size(F.split("_path", "/")))).first()
    labels, folders = deepest[0] or 1, deepest[1] or 1

    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", F.monotonically_increasing_id().alias("_row"), host.alias("host"), path.alias("path"))
    suffixes = F.array(*(F.substring_index("host", ".", -n) for n in range(1, labels + 1)))
    prefixes = F.array(F.lit(""), *(F.concat(F.substring_index("path", "/", n), F.lit("/")) for n in range(1, folders + 1)))
    fitting = F.filter(prefixes, lambda prefix: F.startswith(F.col("path"), prefix))
    expressions = F.array_distinct(F.flatten(F.transform(
        F.array_distinct(suffixes), lambda suffix: F.transform(fitting, lambda prefix: F.concat(suffix, prefix)))))
    expanded = parts.select("*", F.explode(expressions).alias("_expression")).withColumn("_digest", _digest("_expression"))
    fits = ((F.substring("_digest", 1, 8) == F.col("_short")) & (F.col("_digest") == F.col("_full"))
            & F.startswith("path", "_path") & ((F.col("host") == F.col("_host")) | F.endswith("host", F.concat(F.lit("."), "_host"))))
    rule = F.concat("_host", "_path")
    best = F.max(F.when(F.col("_host").isNotNull(), F.struct(F.length(rule).alias("size"), F.length("_host").alias("host_size"),
                                                             rule.alias("rule"), F.col("_verdict").alias("verdict"))))
    return (expanded.join(broadcast_if_small(known), fits, "left").groupBy("_row", "page_id", "host", "path")
            .agg(best.alias("_best"))
            .select("page_id", "host", "path", F.col("_best.rule").alias("rule"),
                    F.coalesce("_best.verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every URL of the ``pages`` table under the default rules."""
    rules = spark.createDataFrame(list(DEFAULT_RULES), "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules)


# DuckDB: the same verdicts by comparing every page with every rule.
PAGE_VERDICTS_SQL = r"""WITH rules(h, p, v) AS (VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
                                     ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
cut AS (SELECT row_number() OVER () AS n, page_id,
               CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest FROM pages),
parts AS (SELECT n, page_id, translate(regexp_extract(rest, '^([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
                 regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM cut),
fit AS (SELECT n, arg_max(h || p, length(h || p)) AS rule, arg_max(v, length(h || p)) AS verdict
        FROM parts JOIN rules ON (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p) GROUP BY n)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM parts LEFT JOIN fit USING (n)"""
