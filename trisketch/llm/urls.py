"""URL filter: host and path rules, and boosted trees for what no rule decides.

URLs that a rule decides are labelled examples.  Gradient-boosted trees learn
from their lexical features (lengths, depth, digit ratio, character entropy,
parameters) and from how often hosts with the same suffix were blocked.  The
trees then judge all other URLs.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

# Bound of the training sample, in distinct labelled URLs.
SAMPLE_URLS = 20_000
# Weight, in URLs, of the overall block rate in a suffix's own rate.
PRIOR = 20.0


class Rule(NamedTuple):
    """A verdict for a host, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
FEATURES = ["length", "host_length", "host_labels", "depth", "digit_ratio", "entropy", "parameters",
            "hyphens", "suffix_rate"]


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def first_rule(rules: tuple[Rule, ...], host: Column, path: Column) -> Column:
    """The longest fitting rule as a struct ``(rule, verdict)``, or null."""
    found = F.lit(None)
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def suffix_of(host: Column) -> Column:
    """What follows the last dot of a host."""
    return F.regexp_extract(host, r"[^.]*\z", 0)


def _lexical(rows: DataFrame) -> DataFrame:
    """Adds the features that a URL shows by itself."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    size = F.greatest(F.length(url), F.lit(1))

    def count(pattern: str, text: Column) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    # Runs of equal characters in the sorted text are the character counts.
    runs = F.regexp_extract_all(F.array_join(F.array_sort(F.split(url, "")), ""), F.lit(r"(?s)(.)\1*"), F.lit(0))
    share = F.transform(runs, lambda r: F.length(r) / size)
    return rows.select(
        "*", F.length(url).cast("double").alias("length"), F.length(host).cast("double").alias("host_length"),
        count(r"[^.]+", host).alias("host_labels"), count(r"/[^/]", path).alias("depth"),
        (count("[0-9]", url) / size).alias("digit_ratio"),
        F.aggregate(share, F.lit(0.0), lambda a, p: a - p * F.log2(p)).alias("entropy"),
        count(r"[?&][^?&=#]+=", url).alias("parameters"), count("-", host).alias("hyphens"),
        suffix_of(host).alias("suffix"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "page_id", url_col: str = "url",
               trees: int = 10, depth: int = 4) -> DataFrame:
    """``(id, host, path, rule, verdict, score)`` for each row of ``pages``.

    ``score`` is the trees' probability of ``block``, also where a rule decides.
    A URL that is null or has no ``://`` has an empty host and path and is judged
    by the trees.  If the rules don't label both allowed and blocked URLs, there
    is nothing to learn: the rest is allowed and ``score`` is null.  Repeated
    rows get the same verdict each, an empty table gives an empty result, and
    other columns are not read.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    rows = rows.select("*", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("found", first_rule(rules, F.col("host"), F.col("path")))
    blocked = (F.col("found.verdict") == "block").cast("double")
    counts = rows.where("found is not null").agg(F.count(F.lit(1)), F.sum(blocked)).first()
    n, n_blocked = counts[0], counts[1] or 0.0
    out = [F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule")]
    if not 0 < n_blocked < n:
        return rows.select(*out, F.coalesce("found.verdict", F.lit("allow")).alias("verdict"),
                           F.lit(None).cast("double").alias("score"))
    # Each label gives up to half of the sample, so a rare one is there too; weights restore their proportion.
    labelled = rows.where("found is not null").select("url", "host", "path", blocked.alias("label")).distinct()
    shares = {r["label"]: min(1.0, SAMPLE_URLS / 2 / r["count"]) for r in labelled.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, shares[1.0]).otherwise(shares[0.0])
    sample = materialize(_lexical(labelled.where(F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < share * (1 << 30)))
                         .withColumn("weight", 1 / share).coalesce(4))
    rate = n_blocked / n
    suffixes = materialize(rows.where("found is not null").groupBy(suffix_of(F.col("host")).alias("suffix")).agg(
        ((F.sum(blocked) + PRIOR * rate) / (F.count(F.lit(1)) + PRIOR)).alias("suffix_rate")))

    def features(x: DataFrame) -> DataFrame:
        x = x.join(suffixes, "suffix", "left").fillna(rate, ["suffix_rate"])
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(x)

    learner = GBTClassifier(maxIter=trees, maxDepth=depth, seed=0, weightCol="weight")
    model = learner.fit(features(sample).select("features", "label", "weight"))
    judged = model.transform(features(_lexical(rows)).drop("prediction"))
    by_trees = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select(*out, F.coalesce("found.verdict", by_trees).alias("verdict"),
                         vector_to_array("probability")[1].alias("score"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, data_dir, "pages"))
