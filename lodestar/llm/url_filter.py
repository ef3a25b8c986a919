"""Judge urls by rules on hosts and paths, found through hashed host-suffix/path-prefix expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/ ? #``, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_suffixes(host: Column, most: int) -> Column:
    """The host and its parent domains of up to ``most`` labels."""
    labels = F.split(host, r"\.")
    n = F.size(labels)
    return F.transform(F.sequence(F.lit(1), F.least(n, F.lit(most))),
                       lambda k: F.array_join(F.slice(labels, n - k + 1, k), "."))


def path_prefixes(path: Column, most: int) -> Column:
    """The path up to each of its first ``most`` slashes, and the empty prefix."""
    pieces = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.least(F.size(pieces) - 1, F.lit(most))),
                       lambda k: F.when(k == 0, F.lit("")).otherwise(
                           F.concat(F.array_join(F.slice(pieces, 1, k), "/"), F.lit("/"))))


def digest(host: Column, prefix: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), prefix), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               hash_chars: int = 8) -> DataFrame:
    """The verdict on every row's url: ``page_id, url, host, path, rule, verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if
    the url's path starts with the rule's. The longest rule wins; of equally long ones that with
    the longer host, then ``block``. Without a fitting rule the verdict is ``default``.

    Each distinct url is expanded into its host suffixes and path prefixes (no more labels or
    slashes than the rules have), joined to the rules on the first ``hash_chars`` digits of the
    expression's digest, and confirmed by the full digest. A rule's path that does not end in a
    slash is filed under its last slash and compared whole.

    A null url, or one without ``://``, has an empty host and path and fits no rule. Repeated rows
    and page ids are judged one by one; other columns of ``pages`` are not read.
    """
    cut = F.regexp_extract("path", r"(?s)^(.*/)?", 0)
    filed = rules.select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
        digest(F.col("host"), cut).alias("rule_digest"),
        F.size(F.split("host", r"\.")).alias("labels"), (F.size(F.split("path", "/")) - 1).alias("slashes"))
    most = filed.agg(F.max("labels"), F.max("slashes")).first()
    urls = pages.select("url").where(F.col("url").isNotNull()).distinct().select(
        "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    expressions = (urls.where("host <> ''")
                   .withColumn("suffix", F.explode(host_suffixes(F.col("host"), most[0] or 0)))
                   .withColumn("prefix", F.explode(path_prefixes(F.col("path"), most[1] or 0)))
                   .select("url", "path", digest(F.col("suffix"), F.col("prefix")).alias("digest")))
    short = expressions.withColumn("short", F.substring("digest", 1, hash_chars))
    fits = (short.join(filed.withColumn("short", F.substring("rule_digest", 1, hash_chars)), "short")
            .where((F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path")))
    rule = F.concat("rule_host", "rule_path")
    best = fits.groupBy("url").agg(F.max(F.struct(
        F.length(rule).alias("length"), F.length("rule_host").alias("host_length"),
        (F.col("rule_verdict") == "block").alias("blocks"), rule.alias("rule"),
        F.col("rule_verdict").alias("verdict"))).alias("best"))
    return pages.select("page_id", "url").join(best, "url", "left").select(
        "page_id", "url",
        F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"),
        F.coalesce(url_path(F.col("url")), F.lit("")).alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
