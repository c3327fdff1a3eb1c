"""Tests for URL classification. All URLs are synthetic."""

import math
import random

import pytest

from logweave.llm import urls
from logweave.llm.boosting import BoostingTrainer
from logweave.llm.queries import URL_RULES
from logweave.llm.urls import UrlModel, classify_urls, label_urls_by_rules
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, get_physical_plan, collect_sorted


@pytest.fixture(scope="module")
def untrained(spark):
    return UrlModel.fit(
        make_df(spark, "url string, blocked boolean", ("http://a.example/", None))
    )


def test_longest_matching_rule_takes_precedence(spark, untrained):
    long_path = "/" + "a." * 100_000
    expected = {
        "https://WWW.Example.com/en/A?x=/#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://awww.example.com/en/": ("awww.example.com", "/en/", "example.com/en/"),
        "http://example.com/en": ("example.com", "/en", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com?to=http://net/es/": ("example.com", "", None),
        "http://example.com:80/": ("example.com:80", "/", None),
        "://net/fr/\n#": ("net", "/fr/\n", "net/fr/"),
        "http://É.internet/es/": ("É.internet", "/es/", None),
        f"http://example.org{long_path}": ("example.org", long_path, None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    urls_df = make_df(spark, "url string", *zip(expected))
    verdicts = {rule.name: rule.verdict for rule in URL_RULES} | {None: "allow"}
    actual = {
        row.url: row[1:5]
        for row in classify_urls(urls_df, untrained, URL_RULES).collect()
    }
    assert actual == {
        url: (*parts, verdicts[parts[2]]) for url, parts in expected.items()
    }
    assert (
        collect_sorted(label_urls_by_rules(urls_df, URL_RULES), "blocked")
        == [(False,)] * 4 + [(True,)] * 2
    )


def test_lexical_features(spark):
    url = "http://a-1.example/x/y22/?p=1&q#z=3"
    parsed_df = urls._with_url_parts(make_df(spark, "url string", (url,)))
    char_probabilities = [url.count(char) / len(url) for char in set(url)]
    entropy = -sum(p * math.log2(p) for p in char_probabilities)
    assert parsed_df.selectExpr(
        *urls.LEXICAL_FEATURES.values()
    ).first() == pytest.approx((35, 11, 2, 1, 7, 2, 5 / 35, entropy, 2, 5))


def test_boosted_trees_learn_feature_interactions(spark):
    rng, rows = random.Random(0), []
    for i in range(900):
        has_deep_path = rng.random() < 0.4
        has_many_params = rng.random() < 0.4
        has_blocked_tld = rng.random() < 0.15
        host = f"{'h' * rng.randint(3, 30)}{i}.{'test' if has_blocked_tld else 'site'}"
        url = f"http://{host}{'/a/b/c/d' if has_deep_path else '/abcdefg'}?{'a&b&c' if has_many_params else 'abcde'}"
        rows.append((url, has_blocked_tld or has_deep_path != has_many_params))
    train_df, test_df = (
        make_df(spark, "url string, blocked boolean", *rows[n::2]) for n in (0, 1)
    )
    classified_df = classify_urls(
        test_df, UrlModel.fit(train_df, BoostingTrainer(trees=4), max_examples=400)
    )
    is_correct = [
        row.blocked == (row.verdict == "block") for row in classified_df.collect()
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)
    assert not any(
        node in get_physical_plan(classified_df)
        for node in ("Python", "Arrow", "Pandas")
    )


def test_duplicate_rows_and_extra_columns_pass_through(spark, untrained):
    urls_df = make_df(
        spark,
        "url string, HOST int, features int, query int",
        *[("x://h", 1, 2, 3)] * 2,
    )
    classified_df = classify_urls(with_conflicting_columns(urls_df), untrained)
    assert (
        collect_sorted(classified_df, "host", "features", "query", "row")
        == [("h", 2, 3, "extra")] * 2
    )
    assert classify_urls(urls_df.limit(0), untrained).collect() == []
