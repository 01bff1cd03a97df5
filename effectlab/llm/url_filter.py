"""URL filter: fixed rules first, and gradient-boosted trees for what no rule covers.

The trees learn from URLs that the rules judge. They see lexical features only: lengths, depth,
share of digits, entropy, parameters, and how often URLs with the same host suffix are blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectlab.llm.common import bounded_sample, written
from effectlab.operators.joins import lookup_join

#: Different labelled URLs that the trees are fitted on, chosen by a hash of the URL if there are more.
TRAIN_ROWS = 20_000
FEATURES = ("url_length", "host_length", "path_length", "depth", "host_labels", "digit_share", "entropy",
            "parameters", "suffix_blocked", "suffix_count")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """`place` is a host and a path, like ``example.org/en/``; it covers all subdomains."""
    place: str
    blocks: bool


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``, up to the path, query or fragment, with A-Z lower-cased; then
    the path up to the query or fragment. Both are empty if the URL is null or has no ``://``."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), _UPPER, _LOWER), F.regexp_extract(text, parts, 2)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The place of the longest rule that fits, or null."""
    found = []
    for rule in sorted(rules, key=lambda r: -len(r.place)):
        domain, slash, rest = rule.place.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.lit(rule.place)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def suffix_of(host: str) -> Column:
    """What follows the last dot of a host."""
    return F.substring_index(host, ".", -1)


def with_lexical_features(urls: DataFrame) -> DataFrame:
    """`urls` (url, host, path) plus the features that a URL has by itself, and its suffix."""
    text = F.coalesce(F.col("url"), F.lit(""))
    n = F.greatest(F.length(text), F.lit(1))
    # -sum p log p over the URL's different characters, each counted by taking it out.
    entropy = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, c: total + F.when(
        c != "", -(n - F.length(F.replace(text, c, F.lit("")))) / n
        * F.log2((n - F.length(F.replace(text, c, F.lit("")))) / n)).otherwise(0.0))
    return urls.select(
        "*", F.length(text).alias("url_length"), F.length("host").alias("host_length"),
        F.length("path").alias("path_length"), F.regexp_count("path", F.lit("/[^/]")).alias("depth"),
        F.regexp_count("host", F.lit("[^.]+")).alias("host_labels"),
        (F.regexp_count(text, F.lit("[0-9]")) / n).alias("digit_share"), entropy.alias("entropy"),
        F.regexp_count(F.regexp_extract(text, r"(?s)\?([^#]*)", 1), F.lit("[^&]+")).alias("parameters"),
        suffix_of("host").alias("suffix"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], *, url_col: str = "url", max_rows: int = TRAIN_ROWS) -> DataFrame:
    """`pages` plus host, path, rule (null if none fits), verdict (allow or block) and blocked.

    A rule's verdict stands; other URLs get that of the trees, whose probability is `blocked`.
    Null and empty URLs are judged like any other, and equal ones alike; URLs of any length are read in full.
    If the rules cover no URL, all are allowed. An empty table gives an empty one.
    Suffix statistics come from one half of all labelled URLs and the trees from the other, so
    that the trees learn how far the statistics can be trusted. Columns of these names are replaced.
    """
    added = {"host", "path", "rule", "verdict", "blocked"}
    kept = [c for c in pages.columns if c.lower() not in added]
    host, path = host_and_path(pages[url_col])
    urls = pages.select(F.struct(*[pages[c] for c in kept]).alias("page"), pages[url_col].alias("url"),
                        host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(False)
    for rule in rules:
        by_rule = F.when(F.col("rule") == rule.place, rule.blocks).otherwise(by_rule)

    labelled = urls.filter("rule is not null").select("url", "host", "path", by_rule.cast("double").alias("label"))
    half = F.pmod(F.xxhash64("url"), F.lit(2))
    suffixes = written(labelled.filter(half == 0).groupBy(suffix_of("host").alias("suffix")).agg(
        ((F.sum("label") + 0.5) / (F.count("*") + 1)).alias("suffix_blocked"),
        F.count("*").cast("double").alias("suffix_count")), "suffixes")
    n_suffixes = suffixes.count()

    def assembled(rows: DataFrame) -> DataFrame:
        filled = lookup_join(rows, suffixes, "suffix", {c: c for c in ("suffix_blocked", "suffix_count")}, level="suffix",
                             table_rows=n_suffixes).fillna({"suffix_blocked": 0.5, "suffix_count": 0.0})
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(filled)

    # Equal URLs are one row with a weight, so that the sample is bounded however often a URL repeats.
    different = written(labelled.filter(half == 1).groupBy("url", "host", "path", "label").agg(F.count("*").cast("double").alias("weight")),
                        "labelled-urls")
    sample = with_lexical_features(bounded_sample(different, "url", max_rows))
    train = written(assembled(sample).select("features", "label", "weight").repartition(1), "url-features")
    scored = assembled(with_lexical_features(urls))
    if train.isEmpty():
        scored = scored.withColumn("blocked", F.lit(0.0))
    else:
        trees = GBTClassifier(maxIter=10, maxDepth=3, seed=0, weightCol="weight").fit(train)
        scored = trees.transform(scored).withColumn("blocked", vector_to_array("probability")[1])
    blocks = F.when(F.col("rule").isNotNull(), by_rule).otherwise(F.col("blocked") >= 0.5)
    return scored.select("page.*", "host", "path", "rule", F.when(blocks, "block").otherwise("allow").alias("verdict"), "blocked")
