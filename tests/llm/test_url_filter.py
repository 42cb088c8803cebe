"""Tests for URL rules, lexical features and boosted trees. All hosts are synthetic."""

import math
import random
import re
import string
from collections import Counter

import pytest

from larkhouse.llm.queries import URL_RULES, url_verdicts
from larkhouse.llm.url_filter import (
    FEATURES,
    UrlModel,
    fit_url_model,
    classify_urls,
    with_host_and_path,
)
from larkhouse.sources.literals import create_local_df
from tests.support import collect_sorted_rows

BLOCK_ALL = UrlModel("9D", {}, 1.0)


def labelled_urls(seed, count):
    """Generate labelled article URLs and three types of blocked URL that no single feature covers."""
    rng = random.Random(seed)

    def make_example(kind):
        domain = "".join(
            rng.choices(
                string.ascii_lowercase + string.digits * 4 * (kind == "generated"), k=12
            )
        )
        suffix = "invalid" if kind == "bad suffix" else rng.choice(["example", "test"])
        query = "&".join(
            f"p{i}={rng.randint(0, 99)}"
            for i in range(6 if kind == "tracker" else rng.randint(0, 2))
        )
        return (
            f"https://{domain}.{suffix}/news/{rng.randint(1, 9999)}?{query}",
            kind != "article",
        )

    return list(
        map(
            make_example,
            rng.choices(
                ["article", "generated", "bad suffix", "tracker"], [6, 1, 1, 1], k=count
            ),
        )
    )


def test_applies_longest_matching_rule_with_model_fallback(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x=/en/",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/15#top",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("ftp://com/fr/a\nb://c", "com", "/fr/a\nb://c", "com/fr/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "block"),
        ("http://example.org:80/", "example.org:80", "/", None, "block"),
        ("://ÉCOLE.example/fr/", "École.example", "/fr/", None, "block"),
        ("example.org/es/", "", "", None, "block"),
        (
            "http://a.example/" + "x" * 100_000,
            "a.example",
            "/" + "x" * 100_000,
            None,
            "block",
        ),
        *[("", "", "", None, "block"), (None, "", "", None, "block")] * 2,
    ]
    pages_df = create_local_df(
        spark, [case[:1] for case in cases], "url string"
    ).selectExpr("*", "1 AS host", "2 AS verdict")
    classified_df = classify_urls(pages_df, URL_RULES, BLOCK_ALL)
    assert collect_sorted_rows(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == collect_sorted_rows(cases)


def test_extracts_url_features(spark):
    url = "https://a-1.shop.example/x/y%20z/item.html?id=7&ref=mail#a&b"
    page_df = with_host_and_path(create_local_df(spark, [(url,)], "url string"))
    features = page_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in FEATURES.items())
    ).first()
    entropy = -sum(
        count / len(url) * math.log2(count / len(url))
        for count in Counter(url).values()
    )
    assert (features.url_entropy, features.url_digit_ratio) == pytest.approx(
        (entropy, 4 / len(url))
    )
    assert (
        features.host_depth,
        features.path_depth,
        features.parameters,
        features.escapes,
    ) == (3, 3, 2, 1)
    assert (
        features.suffix_length,
        features.extension_length,
        features.host_hyphens,
    ) == (7, 4, 1)


def test_model_fit_on_bounded_sample_classifies_unseen_urls_without_udfs(spark, capsys):
    def make_urls_df(rows):
        return create_local_df(spark, rows, "url string, blocked boolean")

    model = fit_url_model(
        make_urls_df([*labelled_urls(1, 2000), (None, True), ("x", None)]),
        max_examples=1000,
    )
    classified_df = classify_urls(
        make_urls_df(labelled_urls(2, 500)).repartition(2), [], model
    )
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 490
    classified_df.explain()
    assert not re.search("Python|UDF", capsys.readouterr().out)


def test_empty_training_set_blocks_no_urls(spark):
    model = fit_url_model(create_local_df(spark, [], "url string, blocked boolean"))
    page_df = create_local_df(spark, [("http://a.example/",)], "url string")
    assert collect_sorted_rows(
        classify_urls(page_df, [], model).select("verdict", "block_probability")
    ) == [("allow", 0.0)]


def test_sample_urls_without_matching_rule_are_classified_by_host(spark, sample):
    unmatched_rows = url_verdicts(spark, sample).filter("rule IS NULL").collect()
    assert {row.verdict for row in unmatched_rows} == {"allow", "block"}
    assert all((row.verdict == "block") == ("-" in row.host) for row in unmatched_rows)
