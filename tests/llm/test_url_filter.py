"""Listed rules take precedence, and mined rules are the simplest that explain the labels.

All URLs are synthetic.
"""

from itertools import combinations, product
from math import prod
from random import Random

from hearthledger.llm.jobs import LISTED_URL_RULES
from hearthledger.llm.url_filter import classify_urls, mine_url_rules
from tests.support import create_df, collect_sorted_rows


def run_url_filter(spark, rows, labelled_urls=()):
    pages_df = create_df(spark, "page_id long, url string", rows)
    pages_df = pages_df.selectExpr("*", "1 AS host", "2 AS rule", "3 AS verdict")
    listed_rules_df = create_df(
        spark, "host string, path string, verdict string", LISTED_URL_RULES
    )
    mined_rules_df = mine_url_rules(
        create_df(spark, "url string, blocked boolean", labelled_urls)
    )
    return classify_urls(pages_df, listed_rules_df, mined_rules_df), mined_rules_df


def test_longest_listed_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/x?q=/fr/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/#x": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/a://b.org/fr/": ("net", "/a://b.org/fr/", "net/", "block"),
        "http://example.net?x/y": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "://É.example.com/de/\n": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        f"//://{'a.' * 9000}org/fr/": (f"{'a.' * 9000}org", "/fr/", "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(expected), (None, "x://net/a://b.org/fr/"), (0, "")] * 2
    classified_df, _ = run_url_filter(spark, rows)
    actual = [
        tuple(row) for row in classified_df.drop("mined_rule", "confidence").collect()
    ]
    assert sorted(actual, key=str) == sorted(
        [(n, *expected[url]) for n, url in rows], key=str
    )


def test_mines_token_pair_when_neither_token_is_predictive_alone(spark):
    sites = ["free", "city", "shop"]
    topics = ["casino", "news", "maps"]
    path_suffix = "/".join(f"step{n}" for n in range(40))
    labelled_urls = [
        (
            f"http://{site}.test/{topic}/{n}/{path_suffix}",
            (site, topic) == ("free", "casino") and n > 0,
        )
        for site, topic, n in product(sites, topics, range(20))
    ]
    labelled_urls += [(None, True), ("http://city.test/casino/", None)]
    labelled_urls += [("http://rare.test", True)] * 50
    urls = [
        "http://free.x/casino",
        "http://free.x/",
        "http://x.x/casino",
        "http://casino.x/free",
    ]
    urls += ["http://rare.test", "http://free.org/fr/casino"]

    classified_df, mined_rules_df = run_url_filter(
        spark, enumerate(urls), labelled_urls
    )
    assert collect_sorted_rows(
        mined_rules_df, "array_join(array_sort(tokens), ' ')", "* EXCEPT (tokens)"
    ) == [
        ("host:city", "allow", 60, 1.0),
        ("host:free path:casino", "block", 19, 0.95),
        ("host:shop", "allow", 60, 1.0),
        ("path:maps", "allow", 60, 1.0),
        ("path:news", "allow", 60, 1.0),
    ]
    assert collect_sorted_rows(
        classified_df.filter("verdict = 'block'"), "page_id", "confidence"
    ) == [(0, 0.95)]


def test_mines_token_pair_outside_top_ten_frequent_tokens(spark):
    path_suffix = "/".join(f"step{n}" for n in range(12))
    labelled_urls = [
        (
            f"http://{site}.test/{topic}/{n}/{path_suffix}",
            (site == "free") == (topic == "casino"),
        )
        for site, topic, n in product(["free", "city"], ["casino", "news"], range(20))
    ]
    labelled_urls += [(f"http://other.test/{n}/{path_suffix}", True) for n in range(20)]
    classified_df, _ = run_url_filter(
        spark, enumerate(["http://free.x/casino", "http://free.x/news"]), labelled_urls
    )
    assert collect_sorted_rows(classified_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
    ]


def test_mined_rules_of_any_length_match_brute_force(spark):
    rng, examples = Random(3), []
    for _ in range(600):
        tokens = {token for token in "abcdefg" if rng.random() < 0.6}
        tokens |= {"twin"} if "a" in tokens else set()
        examples.append((tokens, (tokens >= set("abcde")) != (rng.random() < 0.05)))
    labelled_urls = [
        (f"http://h{n}/{'/'.join(sorted(tokens))}", blocked)
        for n, (tokens, blocked) in enumerate(examples)
    ]

    rules = [set(c) for n in range(1, 9) for c in combinations([*"abcdefg", "twin"], n)]
    frequent_rules = [
        (verdict, rule, hits)
        for verdict, label in [("block", True), ("allow", False)]
        for rule in rules
        for hits in [
            [blocked == label for tokens, blocked in examples if rule <= tokens]
        ]
        if sum(hits) >= 10
    ]
    num_hypotheses = sum("twin" not in rule for _, rule, _ in frequent_rules)
    expected = []
    confident_rules = []
    for verdict, rule, hits in frequent_rules:
        prior = sum(blocked == (verdict == "block") for _, blocked in examples) / len(
            examples
        )
        confidence = sum(hits) / len(hits)
        likelihood_ratio = prod(
            prior / confidence if hit else (1 - prior) / (1 - confidence)
            for hit in hits
        )
        if (
            confidence >= max(0.8, prior + 0.02)
            and likelihood_ratio * num_hypotheses <= 0.05
        ):
            subset_confidences = [
                conf
                for other_verdict, other_rule, conf in confident_rules
                if other_verdict == verdict and other_rule < rule
            ]
            if all(confidence >= conf + 0.02 for conf in subset_confidences):
                name = " ".join(f"path:{token}" for token in sorted(rule))
                expected.append((name, verdict, sum(hits), confidence))
            confident_rules.append((verdict, rule, confidence))

    classified_df, mined_rules_df = run_url_filter(
        spark, enumerate(url for url, _ in labelled_urls), labelled_urls
    )
    actual = [
        (" ".join(sorted(rule.tokens)), *rule[1:]) for rule in mined_rules_df.collect()
    ]
    assert sorted(actual) == sorted(expected)
    assert max(len(name.split()) for name, *_ in actual) >= 5

    for page_id, verdict, confidence in collect_sorted_rows(
        classified_df, "page_id", "verdict", "confidence"
    ):
        path_tokens = {f"path:{token}" for token in examples[page_id][0]}
        matching_rules = [
            rule[:0:-1] for rule in expected if path_tokens.issuperset(rule[0].split())
        ]
        assert (confidence, verdict) == max(matching_rules, default=(None, 0, "allow"))[
            ::2
        ]


def test_mines_no_rules_from_random_labels(spark):
    rng = Random(4)
    paths = (
        "/".join(t for t in "abcdefghijklmn" if rng.random() < 0.5) for _ in range(4000)
    )
    labelled_urls = [
        (f"http://h{n}/{path}", rng.random() < 0.5) for n, path in enumerate(paths)
    ]
    assert mine_url_rules(
        create_df(spark, "url string, blocked boolean", labelled_urls)
    ).isEmpty()
