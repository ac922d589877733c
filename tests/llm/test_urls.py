"""Test URL rules against a pure-Python reference, and the tree model on held-out URLs. All URLs are synthetic."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketflow.llm import queries
from marketflow.llm.characters import entropy
from marketflow.llm.urls import filter_urls, fit_url_model
from tests.llm.corpora import read_rows, table, sort_rows

PAGE_SCHEMA = "page_id BIGINT, url STRING"
LABELLED_URL_SCHEMA = "url STRING, is_blocked BOOLEAN"


def match_url_rules(url, rules):
    """Return the URL's host, path and longest matching rule (None if no rule matches)."""
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith("." + rule[: rule.index("/")])
        and path.startswith(rule[rule.index("/") :])
    ]
    return (
        host,
        path,
        max(matching_rules, key=lambda rule: (len(rule), rules[rule]), default=None),
    )


def generate_urls(seed, n):
    """Generate (url, is_blocked) pairs. Blocked URLs have a random host, many parameters or a specific domain suffix."""
    rng = random.Random(seed)

    def random_word():
        return rng.choice(["news", "garden", "library", "recipes", "travel", "science"])

    url_factories = [
        lambda: (
            f"https://{random_word()}.example.org/{random_word()}/{rng.randrange(999)}",
            False,
        ),
        lambda: (
            f"https://{random_word()}{random_word()}.test/{random_word()}.html?page={rng.randrange(9)}",
            False,
        ),
        lambda: (
            f"https://{''.join(rng.choices(string.ascii_lowercase + string.digits, k=24))}.test/{random_word()}",
            True,
        ),
        lambda: (
            f"https://{random_word()}.test/go?"
            + "&".join(f"{random_word()}={n}" for n in range(rng.randint(4, 9))),
            True,
        ),
        lambda: (
            f"https://{random_word()}.example.net/{random_word()}/{rng.randrange(999)}",
            True,
        ),
    ]
    return [rng.choice(url_factories)() for _ in range(n)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        table(
            spark,
            [*generate_urls(1, 500), (None, False), ("https://a.test/", None)],
            LABELLED_URL_SCHEMA,
        )
    )


def test_model_classifies_held_out_urls_without_python_udfs(spark, model):
    urls = generate_urls(2, 300)
    predictions = filter_urls(
        table(spark, [(n, url) for n, (url, _) in enumerate(urls)], PAGE_SCHEMA), model
    )
    assert sum(
        (row.verdict == "block") == urls[row.page_id][1]
        for row in predictions.collect()
    ) >= 0.98 * len(urls)
    assert not re.search(
        "Python|Pandas|Arrow",
        predictions._jdf.queryExecution().executedPlan().toString(),
    )


def test_unseen_domains_are_classified_by_lexical_features(spark):
    def generate_unique_domain_url():
        is_blocked = rng.random() < 0.5
        domain = "".join(
            rng.choices(string.ascii_lowercase + string.digits * 3 * is_blocked, k=14)
        )
        return f"https://{domain}.test/", is_blocked

    rng = random.Random(3)
    train_urls, test_urls = (
        [generate_unique_domain_url() for _ in range(200)] for _ in range(2)
    )
    # Add label noise so that only a feature with target leakage could fit the training set perfectly.
    train_urls[:10] = [(url, not is_blocked) for url, is_blocked in train_urls[:10]]
    pages = table(
        spark, [(n, url) for n, (url, _) in enumerate(test_urls)], PAGE_SCHEMA
    )
    predictions = filter_urls(
        pages, fit_url_model(table(spark, train_urls, LABELLED_URL_SCHEMA), n_trees=3)
    ).collect()
    assert sum(
        (row.verdict == "block") == test_urls[row.page_id][1] for row in predictions
    ) >= 0.9 * len(test_urls)


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    rules = queries.URL_RULES | {"a.test/": "allow", "test/xy": "block"}
    urls = [
        *(
            f"https://{host}{path}"
            for host in (
                "example.org",
                "A.Example.ORG",
                "badexample.org",
                "org",
                "x.com",
                "xcom",
            )
            for path in (
                "",
                "/",
                "/es/",
                "/ES/",
                "/es",
                "/en/19?x=/",
                "/fr/1#/de/",
                "/de/",
                "?/de/",
                "#x",
            )
        ),
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "x://ÄÖ.org/\n",
            "a?b://c.org/d://e",
            "http://me@x.org:80/",
        ),
        *(
            "http://a.test/xyz",
            "http://a.test/xyz",
            "https://x.org/" + "long/" * 40_000,
        ),
    ]
    pages = [(None if n == 0 else n // 2, url) for n, url in enumerate(urls)]
    rows = filter_urls(table(spark, pages, PAGE_SCHEMA), model, rules).collect()
    assert sort_rows(row[:4] for row in rows) == sort_rows(
        (page_id, *match_url_rules(url, rules)) for page_id, url in pages
    )
    assert all(
        row.verdict
        == rules.get(row.rule, "block" if row.block_score >= 0.5 else "allow")
        for row in rows
    )


def test_entropy_matches_character_level_shannon_entropy(spark):
    texts = ["", "aaaa", "abab", "http://x.test/😀\n😀"]
    for text, actual in (
        table(spark, enumerate(texts)).select("text", entropy(F.col("text"))).collect()
    ):
        probs = [count / len(text) for count in Counter(text).values()]
        assert actual == pytest.approx(-sum(p * math.log2(p) for p in probs))


def test_fit_and_filter_handle_empty_input(spark, model):
    untrained_model = fit_url_model(table(spark, [], LABELLED_URL_SCHEMA))
    assert (
        filter_urls(
            table(spark, [(1, "https://a.test/")], PAGE_SCHEMA), untrained_model
        )
        .first()
        .verdict
        == "allow"
    )
    assert filter_urls(table(spark, [], PAGE_SCHEMA), model).collect() == []


def test_rejects_invalid_rule_verdict(spark, model):
    with pytest.raises(ValueError, match="maybe"):
        filter_urls(table(spark, [], PAGE_SCHEMA), model, {"org/": "maybe"})


def test_url_query_applies_rules_and_otherwise_blocks_unwanted_hosts(
    spark, medium_data
):
    urls = dict(read_rows(medium_data, "pages", "page_id", "url"))
    rows = queries.url_verdicts(spark, medium_data).collect()
    assert {row.page_id: row[1:4] for row in rows} == {
        page_id: match_url_rules(url, queries.URL_RULES)
        for page_id, url in urls.items()
    }
    for row in rows:
        is_unwanted = re.search("casino|pills|bets|adult|spam|track", row.host)
        assert row.verdict == queries.URL_RULES.get(
            row.rule, "block" if is_unwanted else "allow"
        )
