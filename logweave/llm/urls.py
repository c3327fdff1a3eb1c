"""Judging URLs by rules, and by boosted trees where no rule fits, all in built-in functions."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from logweave.llm.boosting import BoostedTrees, BoostingTrainer
from logweave.llm.rows import bounded_sample, null_to_empty, packed, unpack_with_results
from logweave.operators.skew import lookup
from logweave.sources.scratch import save

ALLOW, BLOCK = "allow", "block"
# A suffix with fewer labelled URLs would tell the trees the very labels they are to learn.
MIN_LABELS_PER_SUFFIX = 10
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_SUFFIX_EXPRS = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": "lower(regexp_extract(path, '[.]([^./]*+)$'))",
}
_ENTROPY_EXPR = """aggregate(
    transform(array_remove(array_distinct(split(url, '')), ''),
              symbol -> 1 - length(replace(url, symbol, '')) / length(url)),
    0D, (bits, share) -> bits - share * log2(share))"""
LEXICAL_FEATURES = {
    "length": "length(url)",
    "host_length": "length(host)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "path_length": "length(path)",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "entropy": _ENTROPY_EXPR,
    "parameters": "regexp_count(query, '[^&]+')",
    "query_length": "length(query)",
}


@dataclass(frozen=True)
class UrlRule:
    """Fits the `host` and all its subdomains, if a URL's path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def _with_url_parts(rows: DataFrame) -> DataFrame:
    """Add `host`, `path` and `query`, which are empty if the `url` is null or has no `://`."""
    url = null_to_empty("url")
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return rows.withColumns({"url": url, "host": host, "path": path, "query": query})


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """The `name` and `verdict` of the longest rule that fits; of equally long ones, a block."""
    dotted = concat(lit("."), "host")
    cases = [
        when(
            dotted.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))


def label_urls_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Each `url` that a rule fits, and whether that rule has it `blocked`."""
    blocked = (_longest_matching_rule(rules)["verdict"] == BLOCK).alias("blocked")
    return _with_url_parts(pages.select("url")).select("url", blocked).dropna()


def _with_features(parsed: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the array `features`. A suffix with too few labels has a count and a block rate of -1."""
    features = list(LEXICAL_FEATURES.values())
    for kind, suffix in _SUFFIX_EXPRS.items():
        names = [f"{kind}_labels", f"{kind}_block_rate"]
        known = suffixes.filter(col("kind") == kind).drop("kind").toDF(kind, *names)
        parsed = lookup(parsed.withColumn(kind, expr(suffix)), known, kind, "left")
        features += names
    listed = ", ".join(f"coalesce(double({feature}), -1)" for feature in features)
    return parsed.withColumn("features", expr(f"array({listed})"))


@dataclass(frozen=True)
class UrlModel:
    """Trees over lexical features and the label statistics of host and path suffixes."""

    trees: BoostedTrees
    suffixes: DataFrame

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        boosting: BoostingTrainer = BoostingTrainer(),
        max_examples: int = 100_000,
    ) -> UrlModel:
        """Learn from rows with a `url` and a boolean `blocked`; those without a label are ignored.

        The suffix statistics cover all labelled URLs, and the trees a sample of `max_examples`.
        """
        parsed = save(
            _with_url_parts(labelled.select("url", "blocked").dropna(subset="blocked"))
        )
        pairs = ", ".join(
            f"'{kind}', {suffix}" for kind, suffix in _SUFFIX_EXPRS.items()
        )
        each = parsed.rows.selectExpr(
            f"explode(map({pairs})) AS (kind, suffix)", "blocked"
        )
        counted = each.groupBy("kind", "suffix").agg(
            count("*").alias("labels"), expr("avg(int(blocked)) AS block_rate")
        )
        suffixes = save(counted.filter(col("labels") >= MIN_LABELS_PER_SUFFIX)).rows
        examples = _with_features(bounded_sample(parsed.rows, max_examples), suffixes)
        trees = boosting.fit(examples.withColumnRenamed("blocked", "label"))
        parsed.discard()
        return cls(trees, suffixes)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Every row with the `host`, `path`, `rule`, `verdict` and `block_chance` of its `url`.

    The longest rule that fits decides. Without one, `rule` is null and a URL is blocked if its
    chance is over one half. A null URL is judged like an empty one, and a URL of any length is read
    whole. Repeated rows stay. Other columns pass through unless they have one of the five names.
    """
    judged = _with_features(_with_url_parts(packed(pages, "url")), model.suffixes)
    judged = judged.withColumns(
        {"fitting": _longest_matching_rule(rules), "chance": model.trees.chance()}
    )
    learned = when(col("chance") > 0.5, BLOCK).otherwise(ALLOW)
    results = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("fitting.name"),
        "verdict": coalesce("fitting.verdict", learned),
        "block_chance": col("chance"),
    }
    return unpack_with_results(judged, results)
