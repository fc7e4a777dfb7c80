"""Tests for URL filtering by site rules, with mined rules as fallback. All sites are fictitious."""

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from wattlas.llm import url_filter

PAGE_SCHEMA = "page_id long, url string"
SITE_RULE_SCHEMA = "host string, path string, verdict string"
LABELLED_SCHEMA = "url string, blocked boolean"


def generate_labelled_url(seed: int) -> tuple[str, bool, set[str]]:
    """Return a synthetic URL, its blocked label and its tokens.

    A URL is blocked if its site is "casino", or if its site is "free" and its topic is "pills".
    A few labels are flipped to add noise.
    """
    rng = random.Random(seed)
    site = rng.choice(["casino", "free", "news", "shop"])
    topic = rng.choice(["pills", "books", "maps"])
    query_param = rng.choice(["ref", "page"])
    is_blocked = (site == "casino" or (site, topic) == ("free", "pills")) != (
        seed % 97 == 0
    )
    tokens = {f"host:{site}", "host:example", f"path:{topic}", f"query:{query_param}"}
    return f"https://{site}.example/{topic}/{seed}?{query_param}=1", is_blocked, tokens


def test_mined_rules_match_brute_force_and_classify_held_out_urls(spark):
    examples = [generate_labelled_url(seed) for seed in range(600)]
    rows = [example[:2] for example in examples]
    rows += [*rows[:50], (None, True), ("x", None)]
    labelled_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    held_out = [generate_labelled_url(seed)[:2] for seed in range(1000, 1060)]
    pages_df = spark.createDataFrame(
        list(enumerate(url for url, _ in held_out)), PAGE_SCHEMA
    )

    rules_df = url_filter.mine_rules(labelled_df, min_support=0.02)
    result_df = url_filter.filter_urls(
        pages_df, spark.createDataFrame([], SITE_RULE_SCHEMA), rules_df
    )

    total_counts = Counter()
    blocked_counts = Counter()
    for _, is_blocked, tokens in examples:
        for size in range(1, 5):
            for itemset in map(frozenset, itertools.combinations(tokens, size)):
                total_counts[itemset] += 1
                blocked_counts[itemset] += is_blocked
    strong_rules = [
        s
        for s in total_counts
        if blocked_counts[s] >= 12 and blocked_counts[s] / total_counts[s] >= 0.9
    ]
    assert {
        frozenset(r.tokens): (r.confidence, r.support) for r in rules_df.collect()
    } == {
        itemset: (
            blocked_counts[itemset] / total_counts[itemset],
            blocked_counts[itemset] / 600,
        )
        for itemset in strong_rules
        if not any(other < itemset for other in strong_rules)
    }
    assert frozenset(["host:free", "path:pills"]) in strong_rules
    assert [
        (row.url, row.verdict == "block") for row in sorted(result_df.collect())
    ] == held_out


@pytest.mark.parametrize("n_template_words", [12, 40])
def test_mines_token_pair_rule_despite_long_query_template(spark, n_template_words):
    template = ["t" * (n + 1) for n in range(n_template_words)]
    rows = []
    for n in range(300):
        slug = ["free-pills", "free-pills", "free", "pills", "maps"][n % 5]
        # Omit a word from some URLs so that no two template words always co-occur.
        query = "&".join(
            word for position, word in enumerate(template) if position != n // 5
        )
        rows.append((f"https://shop.example/{slug}/{n}?{query}", slug == "free-pills"))
        rows += [
            (f"https://news.example/{word}/{n}", False) for word in ("free", "pills")
        ]
    pages_df = spark.createDataFrame(
        list(enumerate(url for url, _ in rows)), PAGE_SCHEMA
    )

    rules_df = url_filter.mine_rules(spark.createDataFrame(rows, LABELLED_SCHEMA))
    result_df = url_filter.filter_urls(
        pages_df, spark.createDataFrame([], SITE_RULE_SCHEMA), rules_df
    )

    assert [(r.tokens, r.confidence) for r in rules_df.collect()] == [
        (["path:free", "path:pills"], 1)
    ]
    assert [
        (row.url, row.verdict == "block") for row in sorted(result_df.collect())
    ] == rows


@pytest.mark.parametrize(("n_tokens", "n_words"), [(12, 15), (20, 26), (20, 50)])
def test_mines_only_true_rule_from_long_urls_with_noisy_labels(
    spark, n_tokens, n_words
):
    rng = random.Random(0)
    vocabulary = ["w" * (n + 1) for n in range(n_words)]
    rows, matched_labels = [], []
    for n in range(1000):
        words = rng.sample(vocabulary, n_tokens)
        is_match = {"w", "ww"}.issubset(words)
        rows.append(
            (
                f"https://192.0.2.1/{'/'.join(words)}/{n}",
                is_match != (rng.random() < 0.05),
            )
        )
        matched_labels += [rows[-1][1]] * is_match

    rules_df = url_filter.mine_rules(spark.createDataFrame(rows, LABELLED_SCHEMA))

    assert rules_df.drop("index_token").collect() == [
        (
            ["path:w", "path:ww"],
            sum(matched_labels) / len(matched_labels),
            sum(matched_labels) / 1000,
        )
    ]


def test_mines_rule_whose_tokens_have_below_average_block_rates(spark):
    slugs = ["free-pills"] * 2 + ["free", "pills", "maps"] * 4
    rows = [
        (f"https://shop.example/{slug}/{n}", "-" in slug)
        for n, slug in enumerate(slugs * 30)
    ]
    rows += [(f"https://{'abc'[n % 3]}.example/{n}", n % 4 > 0) for n in range(900)]
    rows += [(f"https://lucky.example/{n}", True) for n in range(3)]

    rules_df = url_filter.mine_rules(spark.createDataFrame(rows, LABELLED_SCHEMA))

    assert [rule.tokens for rule in rules_df.collect()] == [["path:free", "path:pills"]]


def test_mines_rule_with_many_tokens(spark):
    words = "abcdefghijkl"
    paths = [words] * 3 + [words.replace(word, "") for word in words]
    rows = [
        (f"https://a.example/{'/'.join(p)}/{n}", p == words)
        for n, p in enumerate(paths * 99)
    ]

    rules_df = url_filter.mine_rules(spark.createDataFrame(rows, LABELLED_SCHEMA))

    assert [rule.tokens for rule in rules_df.collect()] == [
        [f"path:{word}" for word in words]
    ]


def test_classifies_sample_pages_with_site_rules_and_mined_rule(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    # Synthetic moderation labels: block English pages on .net domains.
    labelled_df = pages_df.filter(F.col("page_id") % 2 == 0)
    labelled_df = labelled_df.select(
        "url", F.col("url").contains(".net/en/").alias("blocked")
    )

    actual = sorted(url_filter.classify_pages(pages_df, labelled_df).collect())

    verdicts = {host + path: verdict for host, path, verdict in url_filter.SITE_RULES}
    for page, row in zip(sorted(pages_df.collect()), actual, strict=True):
        host, path = re.search("://([^/?#]*)([^?#]*)", page.url).groups()
        matching_rules = [
            r for r in verdicts if re.match(rf"([^/]*\.)?{re.escape(r)}", host + path)
        ]
        rule = max(matching_rules, key=len, default=None)
        mined_verdict = "block" if ".net/en/" in page.url else "allow"
        assert row[:5] == (
            page.page_id,
            host,
            path,
            rule,
            verdicts.get(rule, mined_verdict),
        )
    assert ["host:net", "path:en"] in [row.tokens for row in actual if not row.rule]


def test_longest_matching_site_rule_takes_precedence(spark):
    site_rules = [
        ("org", "/", "allow"),
        ("example.org", "/es/", "block"),
        (None, "/", "block"),
    ]
    site_rules += [("com", "/de/", "block"), ("com", "/de/", "allow")]
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/É?x#y",
            "www.example.org",
            "/es/É",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?u=http://com/de/", "example.org", "", None, "allow"),
        ("http://É.example.org:80/es/", "É.example.org:80", "/es/", None, "allow"),
        ("://com/de/\n1", "com", "/de/\n1", "com/de/", "block"),
        ("x://" + "a." * 20_000 + "org/", "a." * 20_000 + "org", "/", "org/", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = spark.createDataFrame(
        [(None, case[0]) for case in cases] * 2, PAGE_SCHEMA
    )
    site_rules = spark.createDataFrame(site_rules, SITE_RULE_SCHEMA)
    empty_rules_df = url_filter.mine_rules(spark.createDataFrame([], LABELLED_SCHEMA))

    result_df = url_filter.filter_urls(
        with_conflicting_columns(pages_df), site_rules, empty_rules_df
    )

    assert Counter(row[1:6] for row in result_df.collect()) == Counter(cases * 2)
    assert (
        url_filter.filter_urls(pages_df.limit(0), site_rules, empty_rules_df).collect()
        == []
    )
