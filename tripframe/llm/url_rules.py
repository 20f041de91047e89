"""Allow and block rules for URLs, matched by a sorted sweep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rules of the ``pages`` job: (verdict, host, path).
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _reversed_host(host: Column) -> Column:
    """``blog.example.org`` as ``org.example.blog``."""
    return F.array_join(F.reverse(F.split(host, "[.]", -1)), ".")


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add host and path of ``url``; both are empty for null or without ``://``."""
    rest = F.expr("substring(url, locate('://', url) + 3)")
    has = F.coalesce(F.col("url").contains("://"), F.lit(False))
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return urls.withColumn("host", F.when(has, F.translate(host, _UPPER, _LOWER)).otherwise("")).withColumn(
        "path", F.when(has, path).otherwise(""))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Give each URL the verdict of the longest rule that fits it.

    ``urls`` needs ``url``; ``rules`` has verdict, host and path.  A rule fits its
    host and all subdomains if the URL's path starts with the rule's.  Adds host,
    path, rule (host and path as one text, null if none fits) and verdict (``default``
    without a rule); columns with these names are replaced.

    A rule is a prefix of canonical keys: reversed host, a space, path.  A URL has
    one key for each level of its host.  Rules and keys are sorted together, and a
    sweep carries the last rule with the rules that enclose it, a stack in which the
    innermost that is still open at a key is the longest that fits.  Keys are dealt out
    by a hash of the URL's row, each share with all rules, so a host with many URLs
    is no burden for one task, and URLs and rules meet in one shuffle.

    The same host and path in several rules counts as one; block wins.  The longest
    rule is that of the longest host, then path.  Rules with nulls are ignored.  A null
    or malformed url fits none.
    """
    spark = urls.sparkSession
    shares = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rules = rules.where("host is not null and path is not null and verdict is not null").groupBy(
        F.translate("host", _UPPER, _LOWER).alias("host"), "path").agg(F.max("verdict").alias("verdict")).select(
        F.concat(_reversed_host(F.col("host")), F.lit(" "), "path").alias("key"),
        F.struct(F.concat("host", "path").alias("rule"), "verdict").alias("found"))
    inner = rules.select("key", F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring("key", 1, n))
                                          ).alias("outer"))
    stacks = inner.join(rules.select(F.col("key").alias("outer"), "found"), "outer").groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct(F.length("outer").alias("size"), "outer", "found")), False).alias("stack"))

    urls = with_host_and_path(urls.drop("host", "path", "rule", "verdict"))
    names = urls.columns
    urls = urls.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("it"), F.monotonically_increasing_id().alias("row"))
    labels = F.split("it.host", "[.]", -1)
    levels = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.struct(
        F.concat(F.array_join(F.slice(F.reverse(labels), 1, n), "."), F.lit(" "), F.col("it.path")).alias("key"),
        (n == F.size(labels)).alias("whole")))
    keys = urls.select("row", "it", F.inline(levels)).select(
        F.pmod(F.xxhash64("row"), F.lit(shares)).alias("share"), "key", F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"),
        "row", F.when(F.col("whole"), F.col("it")).alias("it"))
    copies = stacks.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share"), "key", "stack",
                           F.lit(None).cast("long").alias("row"), F.lit(None).cast(keys.schema["it"].dataType).alias("it"))
    sweep = Window.partitionBy("share").orderBy("key", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = keys.union(copies).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("row is not null")
    best = F.get(F.filter("stack", lambda rule: F.col("key").startswith(rule["outer"])), F.lit(0))["found"]
    level = F.length("key")
    found = swept.withColumn("found", best).groupBy("share", "row").agg(
        F.first("it", ignorenulls=True).alias("it"),
        F.max_by("found", F.when(F.col("found").isNotNull(), level)).alias("found"))
    return found.select(*[F.col(f"it.`{c}`") for c in names], "found.rule",
                        F.coalesce("found.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of ``RULES`` on the url of every page."""
    rules = spark.range(1).select(F.inline(F.array(*[F.struct(
        F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in RULES])))
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


JUDGED_PAGES_SQL = r"""
WITH u AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest FROM pages
), s AS (
    SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path, row_number() OVER () AS r FROM u
), rules(verdict, rhost, rpath) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
)
SELECT page_id, host, path, max_by(rhost || rpath, length(rhost || rpath)) AS rule,
       coalesce(max_by(verdict, length(rhost || rpath)), 'allow') AS verdict
FROM s LEFT JOIN rules ON (host = rhost OR ends_with(host, '.' || rhost)) AND starts_with(path, rpath)
GROUP BY r, page_id, host, path
"""
