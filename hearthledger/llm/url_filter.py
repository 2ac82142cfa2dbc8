"""Allow or block URLs using explicit rules, falling back to association rules mined from labels.

Spark's FP-growth finds frequent itemsets of URL tokens and verdicts. An itemset becomes a rule if
its confidence meets a threshold, is significantly above the base rate, and clearly improves on every
simpler rule. URLs are matched through an inverted index on each rule's rarest token, and the
matching rule with the highest confidence determines the verdict.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    lit,
    transform,
    when,
)

from hearthledger.llm.staging import stage
from hearthledger.llm.urls import url_host, url_path, url_query
from hearthledger.llm.words import ALPHANUMERIC, lower_ascii, lower_words
from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rows import aggregate, with_expressions, first_per_key

ALLOW, BLOCK = "allow", "block"

_RULE_SCHEMA = "tokens array<string>, verdict string, support long, confidence double"


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return the verdict and matching rules for each row of ``pages`` (``page_id``, ``url``).

    The host follows the first ``://``, with A-Z lowercased, and the path ends before ``?`` or
    ``#``. A rule in ``listed_rules`` (``host``, ``path``, ``verdict``) matches its host and all
    subdomains by path prefix. The longest match applies and is reported in ``rule``. If there is
    none, the highest-confidence match in ``mined_rules`` (see ``mine_url_rules``) applies, and
    otherwise the URL is allowed. Ties are resolved in favour of blocking. The output columns are
    ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    A null URL, or one without ``://``, has an empty host and path, matches no mined rule and is
    allowed. Ids may be null or duplicated. Listed rules with a null field are ignored.
    """
    pages = pages.select("page_id", _url())
    parsed_urls = stage(_parse_urls(pages.select("url").distinct()), "addresses")

    best_mined = first_per_key(
        _match_token_rules(parsed_urls, mined_rules),
        ["url"],
        "confidence DESC, support DESC, verdict DESC, size(tokens), tokens",
    ).selectExpr(
        "url",
        "array_join(tokens, ' ') AS mined_rule",
        "verdict AS mined_verdict",
        "confidence",
    )
    with_listed = parsed_urls.join(
        _match_longest_rule(parsed_urls, listed_rules), "url", "left"
    )
    return lookup_join(
        pages, with_listed.join(best_mined, "url", "left").drop("words"), ["url"]
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        f"coalesce(verdict, mined_verdict, '{ALLOW}') AS verdict",
        "mined_rule",
        "confidence",
    )


def mine_url_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_count: int = 10,
    min_confidence: float = 0.8,
    min_gain: float = 0.02,
    significance: float = 0.05,
) -> DataFrame:
    """Mine association rules from labelled URLs (``url``, ``blocked``).

    The output columns are ``tokens`` (any number, rarest first), ``verdict``, ``support`` and
    ``confidence``. Support is the number of labelled URLs with all of a rule's tokens and its
    verdict, and must reach both ``min_count`` and the fraction ``min_support``. Confidence must be
    at least ``min_gain`` above both the base rate and that of any rule with a subset of the tokens.
    It must also be high enough that the probability of random labels producing any rule is below
    ``significance``.

    Every token of every URL is used, so many frequent, independent tokens cause a combinatorial
    explosion of itemsets. URLs are deduplicated per verdict, and null labels are ignored.
    """
    verdict = (
        when(col("blocked").cast("boolean"), BLOCK).otherwise(ALLOW).alias("label")
    )
    examples = labelled_urls.dropna(subset="blocked").select(_url(), verdict).distinct()
    examples = stage(
        _parse_urls(examples).select("url", "label", "words"), "labelled-urls"
    )
    n_total, n_blocked = examples.selectExpr(
        "count(*)", f"count_if(label = '{BLOCK}')"
    ).first()
    min_freq = math.ceil(max(min_count, min_support * n_total, 1))
    if n_total < min_freq:
        return labelled_urls.sparkSession.createDataFrame([], _RULE_SCHEMA)

    url_tokens = examples.selectExpr("url", "label", "explode(words) AS token")
    items = stage(_frequent_items(url_tokens, min_freq), "url-items")
    candidates = _frequent_itemsets(lookup_join(url_tokens, items, ["token"]), min_freq)
    base_rate = (
        f"IF(verdict = '{BLOCK}', {n_blocked}, {n_total - n_blocked}) / {n_total}"
    )
    # Chernoff bound on the p-value of the support, Bonferroni-corrected for the number of candidates.
    chernoff_exponent = """support * ln(confidence / chance)
        + zeroifnull((met - support) * ln(try_divide(1 - confidence, 1 - chance)))"""
    rules = with_expressions(candidates, chance=base_rate).filter(
        f"confidence >= greatest({min_confidence}D, chance + {min_gain}D) "
        f"AND {chernoff_exponent} >= ln({candidates.count()} / {significance}D)"
    )
    rules = stage(rules.drop("met", "chance"), "confident-rules")
    return stage(
        _expand_rules(_prune_redundant_rules(rules, min_gain), items), "url-rules"
    )


def listed_verdicts(pages: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` matching a listed rule, with its ``rule`` and ``verdict``."""
    return _match_longest_rule(
        _parse_urls(pages.select(_url()).distinct()), listed_rules
    )


def _url() -> Column:
    return coalesce(col("url").cast("string"), lit("")).alias("url")


def _parse_urls(urls: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and the distinct ``words``, each prefixed with its URL component."""
    components = {
        "host": url_host("url"),
        "path": url_path("url"),
        "query": url_query("url"),
    }

    def tokenize_component(component: str) -> Column:
        words = lower_words(component, ALPHANUMERIC)
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    words = array_distinct(concat(*map(tokenize_component, components)))
    return urls.withColumns(components).withColumn("words", words).drop("query")


def _match_longest_rule(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching listed ``rule`` and its ``verdict`` for each matched ``url``."""
    rules = rules.select(
        lower_ascii("host").alias("domain"), col("path").alias("prefix"), "verdict"
    ).dropna()
    (depth,) = rules.selectExpr("coalesce(max(size(split(domain, '[.]'))), 1)").first()
    domains = with_expressions(parsed_urls, labels="split(host, '[.]')").selectExpr(
        "url",
        "path",
        f"""explode(transform(
            sequence(1, least({depth}, size(labels))), n -> array_join(slice(labels, -n, n), '.')
        )) AS domain""",
    )
    matches = lookup_join(domains, rules, ["domain"]).filter("startswith(path, prefix)")
    matches = matches.selectExpr("url", "domain || prefix AS rule", "verdict")
    return first_per_key(matches, ["url"], "length(rule) DESC, verdict DESC, rule")


def _match_token_rules(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to every rule whose ``tokens`` are a subset of its ``words``."""
    rule_tokens = rules.selectExpr("explode(tokens) AS token").distinct()
    # Keep only words used by a rule, which bounds the words per URL regardless of its length.
    url_tokens = lookup_join(
        parsed_urls.selectExpr("url", "explode(words) AS token"), rule_tokens, ["token"]
    )
    url_tokens = aggregate(url_tokens, ["url"], words="collect_list(token)")
    index = with_expressions(rules, token="tokens[0]")
    candidates = lookup_join(
        url_tokens.selectExpr("*", "explode(words) AS token"), index, ["token"]
    )
    return candidates.filter("size(array_except(tokens, words)) = 0")


def _frequent_items(url_tokens: DataFrame, min_freq: int) -> DataFrame:
    """Map each frequent ``token`` to an ``item`` id. Rarer items sort first.

    Tokens that always co-occur share one item; otherwise every subset of them would be frequent.
    """
    token_stats = aggregate(
        url_tokens, ["token"], uses="count(*)", holders="bit_xor(xxhash64(url, label))"
    )
    item_expr = "format_string('%019d %x', uses, holders) AS item"
    return token_stats.filter(f"uses >= {min_freq}").selectExpr("token", item_expr)


def _frequent_itemsets(url_items: DataFrame, min_freq: int) -> DataFrame:
    """Return the frequent itemsets per verdict, with their count across verdicts in ``met``."""
    baskets = aggregate(
        url_items, ["url", "label"], items="array_append(collect_set(item), label)"
    )
    baskets = stage(baskets.select("items"), "baskets")
    min_support = min((min_freq - 0.5) / max(baskets.count(), 1), 1.0)
    n_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=n_partitions)
        .fit(baskets)
        .freqItemsets
    )
    itemsets = itemsets.filter(f"freq >= {min_freq}").selectExpr(
        f"sort_array(array_except(items, array{ALLOW, BLOCK})) AS tokens",
        f"get(array_intersect(items, array{ALLOW, BLOCK}), 0) AS verdict",
        "freq AS support",
    )
    itemsets = stage(itemsets.filter("size(tokens) > 0"), "frequent-combinations")
    totals = itemsets.filter("verdict IS NULL").selectExpr("tokens", "support AS met")
    rules = itemsets.filter("verdict IS NOT NULL").join(totals, "tokens")
    return with_expressions(rules, confidence="support / met")


def _expand_rules(rules: DataFrame, items: DataFrame) -> DataFrame:
    """Expand each rule into the Cartesian product of its items' tokens."""
    item_tokens = aggregate(items, ["item"], synonyms="collect_list(token)")
    choices = aggregate(
        lookup_join(
            rules.selectExpr("*", "explode(tokens) AS item"), item_tokens, ["item"]
        ),
        rules.columns,
        choices="array_sort(collect_list(struct(item, synonyms))).synonyms",
    )
    merge_expr = "flatten(transform(ways, way -> transform(choice, token -> array_append(way, token))))"
    initial_expr = "CAST(array(array()) AS ARRAY<ARRAY<STRING>>)"
    product_expr = f"aggregate(choices, {initial_expr}, (ways, choice) -> {merge_expr})"
    return choices.selectExpr(
        f"explode({product_expr}) AS tokens", "verdict", "support", "confidence"
    )


def _prune_redundant_rules(rules: DataFrame, min_gain: float) -> DataFrame:
    """Drop rules that gain less than ``min_gain`` confidence over a rule with a token subset."""
    subrules = rules.selectExpr(
        "tokens[0] AS token",
        "tokens AS subset",
        "verdict",
        f"confidence + {min_gain}D AS needed",
    )
    pairs = rules.selectExpr("*", "explode(tokens) AS token").join(
        subrules, ["token", "verdict"]
    )
    is_proper_subset = (
        "size(subset) < size(tokens) AND size(array_except(subset, tokens)) = 0"
    )
    redundant = pairs.filter(f"confidence < needed AND {is_proper_subset}")
    return rules.join(
        redundant.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti"
    )
