"""Classify pages as allowed or blocked based on their URLs.

Hand-written site rules take precedence. All other URLs are classified by association rules, which
Spark's FP-growth mines from labelled URLs: token combinations that strongly predict a block.
"""

import math
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlas.functions.skew import salted_join
from wattlas.sources.storage import ensure_checkpoint_dir

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
QUERY_PATTERN = r"^[^?#]*\?([^#]*)"

# Sentinels for the label item in a transaction and for the context shared by all URLs. They cannot
# collide with tokens, which always contain a colon.
BLOCKED, ANY_URL = "blocked", "any"
# Standard normal quantile for a 95% confidence interval.
Z = 1.96

# The built-in policy applied by ``classify_pages``, as (host, path prefix, verdict).
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the host, with A-Z lower-cased, and the path. Without ``://`` both are empty."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, i)
        for i in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def url_tokens(url: Column) -> Column:
    """Return the distinct words of a URL, each prefixed with its component: host, path or query."""
    host, path = split_url(url)
    query = F.regexp_extract(F.coalesce(url, F.lit("")), QUERY_PATTERN, 1)

    def tokenise(prefix: str, component: Column) -> Column:
        words = F.regexp_extract_all(F.lower(component), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    token_arrays = (
        tokenise("host", host),
        tokenise("path", path),
        tokenise("query", query),
    )
    return F.array_distinct(F.concat(*token_arrays))


def lower_bound(confidence: Column, n_urls: Column) -> Column:
    """Return the Wilson score lower bound for a proportion observed over ``n_urls`` URLs."""
    margin = Z * F.sqrt(
        confidence * (1 - confidence) / n_urls + (Z / (2 * n_urls)) ** 2
    )
    return (confidence + Z**2 / (2 * n_urls) - margin) / (1 + Z**2 / n_urls)


def select_informative_tokens(urls: DataFrame, n_tokens: int) -> DataFrame:
    """Select the ``tokens`` that predict the ``blocked`` label, for use in itemset mining.

    FP-growth enumerates every frequent itemset, and a single URL template of n words produces 2^n.
    A token is therefore kept only if it significantly raises the block rate, correcting for
    ``n_tokens`` comparisons, either overall or among the URLs that contain some other token. Tokens
    that nearly always co-occur are collapsed into the most informative one, unless they add signal.
    """
    pair_counts = (
        urls.groupBy("tokens", "blocked")
        .count()
        .withColumn("tokens", F.array_append("tokens", ANY_URL))
        .withColumn("token", F.explode("tokens"))
        .withColumn("context", F.explode("tokens"))
        .groupBy("token", "context")
        .agg(
            F.sum("count").alias("n"),
            F.sum(F.col("count") * F.col("blocked").cast("int")),
        )
        .toDF("token", "context", "n", "n_blocked")
        .checkpoint()
    )
    context_counts = pair_counts.filter(F.col("token") == F.col("context")).drop(
        "token"
    )
    context_counts = context_counts.toDF("context", "context_n", "context_blocked")

    # Two-proportion z-test comparing URLs with and without the token within each context.
    n, context_n = F.col("n"), F.col("context_n")
    base_rate = F.col("context_blocked") / context_n
    stddev = F.sqrt(n * base_rate * (1 - base_rate) * (1 - n / context_n))
    z_score = F.coalesce(
        F.try_divide(F.col("n_blocked") - n * base_rate, stddev), F.lit(0.0)
    )
    is_significant = F.col("z_score") >= math.sqrt(2 * math.log(100 * max(n_tokens, 1)))
    scores = salted_join(
        pair_counts, context_counts, ["context"], ["token"], lookup_rows=n_tokens
    )
    scores = scores.withColumn("z_score", z_score).checkpoint()

    overall_stats = F.when(
        F.col("context") == ANY_URL, F.struct("z_score", "token", "n")
    )
    informative = (
        scores.groupBy("token")
        .agg(
            F.max(overall_stats).alias("own"),
            F.bool_or(is_significant).alias("is_telling"),
        )
        .filter(F.col("is_telling"))
        .select("token", "own")
        .checkpoint()
    )
    correlated = scores.filter(~is_significant & (2 * n >= context_n))
    correlated = salted_join(
        correlated, informative, ["token"], ["context"], lookup_rows=n_tokens
    )
    contexts = informative.toDF("context", "other")
    redundant = salted_join(
        correlated, contexts, ["context"], ["token"], lookup_rows=n_tokens
    ).filter((n >= 0.9 * F.col("own.n")) & (F.col("other") > F.col("own")))
    return informative.join(redundant.select("token"), "token", "left_anti").select(
        "token"
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.9,
    min_lower_bound: float = 0.7,
    max_examples: int = 1_000_000,
) -> DataFrame:
    """Mine block rules (``tokens``, ``confidence``, ``support``) from ``url`` and ``blocked``.

    A rule must meet ``min_support`` and ``min_confidence``, and the lower bound of the 95% interval
    for its confidence must be at least ``min_lower_bound``. By default that requires nine URLs,
    which prevents spurious rules from small samples. A rule whose tokens are a strict superset of
    another rule's is pruned. Each rule is indexed by its rarest token, ``index_token``. Rows with
    nulls and duplicate rows are dropped.

    Mining uses a hash-based sample of up to about ``max_examples`` URLs. Any token can form a
    single-token rule, and those from ``select_informative_tokens`` can form rules of any length.
    """
    ensure_checkpoint_dir(labelled_urls.sparkSession)
    examples = (
        labelled_urls.select("url", F.col("blocked").cast("boolean"))
        .dropna()
        .distinct()
    )
    sample_hash = F.xxhash64("url") / 2.0**64 + 0.5
    examples = examples.filter(sample_hash <= max_examples / max(examples.count(), 1))
    examples = examples.withColumn("url_tokens", url_tokens(F.col("url"))).checkpoint()
    n_examples = examples.count()
    min_sample_size = Z**2 * min_lower_bound / (1 - min_lower_bound)
    min_blocked = math.ceil(max(min_support * n_examples, min_sample_size, 1))

    n_urls = F.col("n_urls")
    confidence = F.col("n_blocked") / F.col("n_urls")
    is_rule = (confidence >= min_confidence) & (
        lower_bound(confidence, n_urls) >= min_lower_bound
    )
    postings = examples.select("url", "blocked", F.explode("url_tokens").alias("token"))
    frequent_tokens = (
        postings.groupBy("token")
        .agg(F.count("*").alias("n_urls"), F.count_if("blocked").alias("n_blocked"))
        .filter(F.col("n_blocked") >= min_blocked)
        .select("token", n_urls.alias("token_urls"), is_rule.alias("is_rule"))
        .checkpoint()
    )
    n_frequent = frequent_tokens.count()
    postings = salted_join(
        postings, frequent_tokens, ["token"], ["url"], lookup_rows=n_frequent
    )
    postings = postings.checkpoint()

    # A token that is a rule by itself is never part of a longer one, so it gets its own transaction.
    singletons = postings.filter(F.col("is_rule"))
    candidates = postings.filter(~F.col("is_rule"))
    tokens = F.sort_array(F.collect_list("token")).alias("tokens")
    informative = select_informative_tokens(
        candidates.groupBy("url", "blocked").agg(tokens), n_frequent
    ).checkpoint()
    label = F.when(F.col("blocked"), F.array(F.lit(BLOCKED))).otherwise(F.array())
    transactions = (
        salted_join(candidates, informative, ["token"], ["url"], lookup_rows=n_frequent)
        .groupBy("url", "blocked")
        .agg(tokens)
        .union(singletons.select("url", "blocked", F.array("token")))
        .select(F.concat("tokens", label).alias("items"))
        .checkpoint()
    )
    fp_growth = FPGrowth(
        minSupport=(min_blocked - 0.5) / max(transactions.count(), min_blocked)
    )

    # An itemset that is frequent with the label is also frequent without it.
    itemsets = (
        fp_growth.fit(transactions)
        .freqItemsets.groupBy(
            F.sort_array(F.array_remove("items", BLOCKED)).alias("tokens")
        )
        .agg(
            F.max("freq").alias("n_urls"),
            F.max(F.when(F.array_contains("items", BLOCKED), F.col("freq"))).alias(
                "n_blocked"
            ),
        )
        .filter(is_rule)
        .withColumn("token", F.explode("tokens"))
        .checkpoint()
    )
    rules = (
        salted_join(
            itemsets, frequent_tokens, ["token"], ["tokens"], lookup_rows=n_frequent
        )
        .groupBy("tokens")
        .agg(
            F.min(F.struct("token_urls", "token"))["token"].alias("index_token"),
            F.max(confidence).alias("confidence"),
            F.max(F.col("n_blocked") / n_examples).alias("support"),
        )
        .checkpoint()
    )

    rule_tokens = rules.select("tokens", F.explode("tokens").alias("index_token"))
    rule_index = rules.select("index_token", F.col("tokens").alias("shorter"))
    redundant_rules = (
        salted_join(
            rule_tokens,
            rule_index,
            ["index_token"],
            ["tokens"],
            lookup_rows=rules.count(),
        )
        .filter(F.size("shorter") < F.size("tokens"))
        .filter(F.size(F.array_except("shorter", "tokens")) == 0)
        .select("tokens")
    )
    return rules.join(redundant_rules, "tokens", "left_anti")


def filter_urls(
    pages: DataFrame, site_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Classify each page (``page_id``, ``url``) by site rules, falling back to mined rules.

    A site rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is
    a prefix of the page's path. The longest match wins; ties go to the longer host, then to a
    block. Site rules with nulls are ignored. A mined rule blocks URLs that contain all its tokens.
    Both are matched with joins: site rules on host suffixes, mined rules on an inverted token index.

    Returns one row per input row: ``page_id``, ``url``, ``host``, ``path``, the site ``rule``, the
    ``verdict``, and the ``tokens`` and ``confidence`` of the highest-confidence matching mined
    rule. A null URL, or one without ``://``, has an empty host and path. Unmatched URLs are
    allowed. Null ids and duplicate rows are preserved, other columns are ignored, and empty input
    returns no rows. The cost of a very long URL is proportional to its length times its number of
    distinct words.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    # Salt by partition id, because no column distinguishes duplicate rows.
    url = F.col("page.url")
    salt_cols = [F.spark_partition_id()]
    urls = pages.select(F.struct("page_id", "url").alias("page")).select(
        "page", *split_url(url)
    )

    site_rules = site_rules.select("host", "path", "verdict").dropna()
    site_rules = site_rules.toDF("suffix", "prefix", "verdict")
    n_site_rules, max_depth = site_rules.agg(
        F.count("*"), F.max(F.size(F.split("suffix", r"\.")))
    ).first()
    host_labels = F.split("host", r"\.")
    depths = F.sequence(F.lit(1), F.least(F.size(host_labels), F.lit(max_depth or 1)))
    suffixes = urls.withColumn("depth", F.explode(depths)).withColumn(
        "suffix",
        F.array_join(F.slice(host_labels, -F.col("depth"), F.col("depth")), "."),
    )
    rule = F.concat("suffix", "prefix").alias("rule")
    site_matches = (
        salted_join(
            suffixes, site_rules, ["suffix"], salt_cols, lookup_rows=n_site_rules
        )
        .filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("page")
        .agg(F.max(F.struct(F.length(rule), "depth", "verdict", rule)).alias("site"))
    )

    index = mined_rules.select("index_token", "tokens", "confidence").checkpoint()
    postings = urls.select("page", url_tokens(url).alias("url_tokens")).withColumn(
        "index_token", F.explode("url_tokens")
    )
    mined_matches = (
        salted_join(
            postings, index, ["index_token"], salt_cols, lookup_rows=index.count()
        )
        .filter(F.size(F.array_except("tokens", "url_tokens")) == 0)
        .groupBy("page")
        .agg(F.max(F.struct("confidence", -F.size("tokens"), "tokens")).alias("mined"))
    )

    matches = site_matches.join(mined_matches, "page", "full").checkpoint()
    mined_verdict = F.when(F.col("mined").isNull(), "allow").otherwise("block")
    return salted_join(
        urls, matches, ["page"], salt_cols, "left", matches.count()
    ).select(
        "page.*",
        "host",
        "path",
        "site.rule",
        F.coalesce("site.verdict", mined_verdict).alias("verdict"),
        "mined.tokens",
        "mined.confidence",
    )


def classify_pages(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify pages by ``SITE_RULES``, falling back to rules mined from ``labelled_urls``."""
    site_rules = pa.table(list(zip(*SITE_RULES)), ["host", "path", "verdict"])
    site_rules = pages.sparkSession.createDataFrame(site_rules)
    return filter_urls(pages, site_rules, mine_rules(labelled_urls)).drop("url")
