"""Tests for URL classification. All hostnames are synthetic."""

from __future__ import annotations

import random

import pytest

from quayload.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, train_url_model
from tests.llm.samples import with_extra_columns, words
from tests.support import (
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    collect_sorted_values,
)

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(ALLOW, "a.test", "/xy"),
    Rule(BLOCK, "test", "/xyzz"),
]


def generate_labelled_urls(seeds):
    """Yield (url, blocked) pairs. Odd seeds get a blocked keyword in either the host or the path."""
    for seed in seeds:
        rng, (site, page) = random.Random(seed), words(seed, 2)
        topics = rng.choices(["news", "garden", "recipes", "library"], k=2)
        if seed % 2:
            topics[rng.randrange(2)] = rng.choice(["casino", "pills", "jackpot"])
        yield f"https://{site}{topics[0]}.example/{topics[1]}-{page}", bool(seed % 2)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_urls(range(600)),
        *generate_labelled_urls([1] * 50),
        (None, True),
        ("x://y", None),
    ]
    return train_url_model(
        with_extra_columns(spark.createDataFrame(rows, LABELLED_URL_SCHEMA), "host"),
        200,
    )


def test_classifies_unseen_urls_accurately_without_shuffle(spark, model):
    classified_df = classify_urls(
        spark.createDataFrame(
            generate_labelled_urls(range(1000, 1400)), LABELLED_URL_SCHEMA
        ),
        model,
    )
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 392
    assert "Exchange" not in get_physical_plan(classified_df)


def test_applies_longest_matching_rule_to_edge_case_urls(spark, model):
    long_path = "/" + "p" * 1_000_000
    cases = [
        (
            "http://Casino.EXAMPLE.net/en/a?b#c",
            "casino.example.net",
            "/en/a",
            "example.net/en/",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/"),
        ("http://net/", "net", "/", "net/"),
        ("http://net/", "net", "/", "net/"),
        ("http://a.test/xyzz", "a.test", "/xyzz", "a.test/xy"),
        (f"http://É.net{long_path}", "É.net", long_path, "net/"),
        ("http://example.net", "example.net", "", None),
        ("http://a.org?u=x://b.net/", "a.org", "", None),
        ("http://internet/\n", "internet", "/\n", None),
        ("example.net/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    urls_df = spark.createDataFrame([case[:1] for case in cases], "url string")
    classified_df = classify_urls(
        with_extra_columns(urls_df, "host", "rule", "verdict"), model, RULES
    )
    assert collect_sorted_rows(
        classified_df.select("url", "host", "path", "rule")
    ) == sort_rows(cases)
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in RULES}
    for rule, probability, verdict in collect_sorted_rows(
        classified_df.select("rule", "block_probability", "verdict")
    ):
        assert verdict == verdict_by_rule.get(
            rule, BLOCK if probability > 0.5 else ALLOW
        )


def test_empty_input_returns_no_rows_and_untrained_model_defaults_to_allow(
    spark, model
):
    empty_df = spark.createDataFrame([], LABELLED_URL_SCHEMA)
    assert classify_urls(empty_df, model, RULES).isEmpty()
    urls_df = spark.createDataFrame(generate_labelled_urls([1]), LABELLED_URL_SCHEMA)
    assert collect_sorted_values(
        classify_urls(urls_df, train_url_model(empty_df)).select("verdict")
    ) == [ALLOW]
