"""Tests that trie-based URL filtering selects the same rule as a linear scan."""

import random

import pytest
from pyspark.sql import functions as F

from roadpulse.llm.plans import URL_RULES
from roadpulse.llm.shards import split_into_shards
from roadpulse.llm.tables import SCHEMAS
from roadpulse.llm.urls import ALLOW, BLOCK, RULE_SCHEMA, judge_urls
from tests.builders import frame
from tests.compare import column_values, collect_records
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)


def run_url_filter(spark, urls, rules, **options) -> list[dict]:
    pages_df = frame(
        spark,
        [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)],
        SCHEMAS["pages"],
    )
    rules_df = frame(
        spark,
        [dict(zip(("verdict", "host", "path"), rule)) for rule in rules],
        RULE_SCHEMA,
    )
    return collect_records(
        judge_urls(
            with_conflicting_columns(pages_df).withColumn("host", F.lit(1)),
            rules_df,
            **options,
        ),
        "page_id",
    )


def test_edge_case_urls_get_expected_verdicts(spark):
    cases = [
        (
            "https://A.Example.NET/en/x?y=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("https://example.net/EN/x", "example.net", "/EN/x", "net/", BLOCK),
        ("https://example.net/en", "example.net", "/en", "net/", BLOCK),
        ("https://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        (
            "https://example.net?to=http://example.com/de/",
            "example.net",
            "",
            None,
            ALLOW,
        ),
        ("http://example.com/de/#top", "example.com", "/de/", "example.com/de/", BLOCK),
        (
            "http://É.org/fr/" + "x/" * 50_000,
            "É.org",
            "/fr/" + "x/" * 50_000,
            "org/fr/",
            ALLOW,
        ),
        ("http://internet/", "internet", "/", None, ALLOW),
        ("example.net/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    actual = run_url_filter(spark, [case[0] for case in cases], URL_RULES)
    assert [
        tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
        for row in actual
    ] == cases
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 400], ids=["one trie", "several"])
def test_trie_matches_linear_scan_on_random_rules(spark, broadcast_bytes):
    rng = random.Random(3)

    def make_host_and_path(max_depth: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_depth)))
        return host, "".join(
            "/" + rng.choice(["", "x", "xy", "y"])
            for _ in range(rng.randint(0, max_depth))
        )

    rules = [(rng.choice([ALLOW, BLOCK]), *make_host_and_path(2)) for _ in range(80)]
    url_parts = [make_host_and_path(4) for _ in range(400)]
    actual = run_url_filter(
        spark,
        [f"http://{host}{path}" for host, path in url_parts],
        rules,
        broadcast_bytes=broadcast_bytes,
    )
    for (host, path), row in zip(url_parts, actual, strict=True):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0] == BLOCK),
            default=None,
        )
        assert (row["verdict"], row["rule"]) == (
            (best[0], best[1] + best[2]) if best else (ALLOW, None)
        )


def test_ignores_invalid_rules_and_falls_back_to_default_verdict(spark):
    rules = [
        (None, "a", "/"),
        ("maybe", "a", "/"),
        (ALLOW, None, "/"),
        (ALLOW, "", ""),
        ("ALLOW", "B", None),
    ]
    urls = ["x://a/", "x://b", None]
    assert column_values(
        run_url_filter(spark, urls, rules, default=BLOCK), "verdict"
    ) == [BLOCK, ALLOW, BLOCK]
    assert column_values(run_url_filter(spark, urls, []), "verdict") == [ALLOW] * 3


def test_shards_respect_size_limit_and_preserve_all_rows(spark):
    shards = [
        column_values(shard, "id")
        for shard in split_into_shards(spark.range(30), F.lit(10), 120)
    ]
    assert max(map(len, shards)) <= 12 and sorted(sum(shards, [])) == list(range(30))
