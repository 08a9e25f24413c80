"""URL filter: rules for hosts and paths, and a logistic regression for the rest.

The regression reads hashed runs of characters of host and path.  It learns
from a small table of labelled URLs, by default those that the rules decide.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Decides URLs of ``host`` and its subdomains whose path begins with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"), Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))

#: The most labelled URLs that the regression learns from, and its feature count.
MOST_LABELLED, FEATURES = 5000, 1 << 13
#: Lengths of the runs of characters.
RUNS = (2, 3, 4)

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path`` of its ``url``,
    both empty if that is null or has no ``://``."""
    url = F.coalesce("url", F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return pages.withColumn("host", F.translate(host, _CAPITALS, _SMALL)).withColumn("path", F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1))


def _decided(rules: tuple[Rule, ...], field: str) -> Column:
    """That field of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, field))).otherwise(found)
    return found


def _features(rows: DataFrame) -> DataFrame:
    text = F.concat(F.lit("^"), "host", F.lit(" "), "path", F.lit("$"))
    rows = rows.withColumn("_text_", text)
    runs = [F.expr(f"transform(sequence(1, greatest(length(_text_) - {n - 1}, 1)), i -> substring(_text_, i, {n}))") for n in RUNS]
    rows = rows.withColumn("_runs_", F.concat(*runs)).drop("_text_")
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_runs_", outputCol="_features_").transform(rows).drop("_runs_")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, labelled: DataFrame | None = None, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (the name of the longest that
    fits, or null), ``verdict`` (``allow`` or ``block``) and ``block_probability``
    by the regression, for each row of ``pages``.

    ``labelled`` has the columns ``url`` and ``verdict``; without it, the URLs
    that rules decide are the labels.  At most ``most_labelled`` of them are
    used, those with the smallest hashes.  If they hold one verdict only, it is
    everyone's; without any, what no rule decides is allowed.
    """
    split = with_host_and_path(pages.select("page_id", "url"))
    judged = split.select("page_id", "host", "path", _decided(rules, "name").alias("rule"), _decided(rules, "verdict").alias("_verdict_"))
    known = judged if labelled is None else with_host_and_path(labelled).withColumn("_verdict_", F.col("verdict"))
    known = known.where("_verdict_ is not null").select("host", "path", (F.col("_verdict_") == "block").cast("double").alias("label")).distinct()
    sample = _features(known.orderBy(F.xxhash64("host", "path"), "host", "path").limit(most_labelled)).cache()
    share = sample.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        scored = judged.withColumn("block_probability", F.lit(share or 0.0))
    else:
        model = LogisticRegression(featuresCol="_features_", predictionCol="_predicted_", rawPredictionCol="_raw_", probabilityCol="_probability_", regParam=1e-3, maxIter=50).fit(sample)
        scored = model.transform(_features(judged)).withColumn("block_probability", vector_to_array("_probability_")[1])
    sample.unpersist()
    verdict = F.coalesce("_verdict_", F.when(F.col("block_probability") > 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_probability")

