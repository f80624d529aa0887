"""Tests for URL rule parsing, precedence and tries that exceed the broadcast limit."""

import random

import pytest
from pyspark.sql.functions import lit

from tarnwatch import cli
from tarnwatch.errors import InputError
from tarnwatch.llm import jobs, urls
from tarnwatch.llm.__main__ import COMMANDS
from tarnwatch.sources.outputs import read_output
from tests.llm.support import assert_matches_reference_sql, table
from tests.support import rows_of

PAGE_SCHEMA = "page_id bigint, url string"


def test_cli_output_matches_reference_sql(spark, small_data, output_dir):
    assert (
        cli.main(
            ["url_verdicts", "--input", small_data, "--output", output_dir], COMMANDS
        )
        == 0
    )
    output_df = read_output(spark, output_dir, "url_verdicts")
    assert_matches_reference_sql(output_df, "url_verdicts", small_data)


def test_splitting_rules_across_tries_preserves_verdicts(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(urls, "TRIE_CHARS", 12)
    assert_matches_reference_sql(
        jobs.url_verdicts(spark, small_data), "url_verdicts", small_data
    )


def test_precedence_is_longest_rule_then_longest_host_then_block(spark):
    allowlist = ["org/", "a.org/ads/ok", "b.a.org/x", "same.net/", "Bare.NET"]
    blocklist = ["a.org/ads", "a.org/xyz", "same.net/"]
    expected = {
        "http://WWW.A.org/adsense?x=/ads/ok": ("a.org/ads", "block"),
        "http://a.org/ads/okay#top": ("a.org/ads/ok", "allow"),
        "http://a.org/Ads": ("org/", "allow"),
        "http://nota.org/ads": ("org/", "allow"),
        "http://b.a.org/xyz": ("b.a.org/x", "allow"),
        "http://same.net/": ("same.net/", "block"),
        "http://bare.net": ("bare.net", "allow"),
        "http://a.org?/ads": (None, "block"),
        "http://a.org.evil.com/?to=http://a.org/": (None, "block"),
    }
    pages_df = table(spark, enumerate(expected), PAGE_SCHEMA)
    classified = rows_of(
        urls.classify_urls(pages_df, allowlist, blocklist, default="block")
    )
    assert [row[3:] for row in classified] == list(expected.values())


def test_random_rules_match_brute_force(spark):
    rng = random.Random(0)

    def make_address(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_path_chars)))

    def brute_force_classify(host: str, path: str) -> tuple:
        matches = [
            (
                len(domain + prefix),
                len(domain),
                verdict == "block",
                domain + prefix,
                verdict,
            )
            for verdict, rule_list in rules.items()
            for domain, prefix in rule_list
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return host, path, *max(matches, default=(None, "allow"))[-2:]

    rules = {
        verdict: [make_address(3, 3) for _ in range(30)] for verdict in urls.VERDICTS
    }
    addresses = [make_address(4, 6) for _ in range(2_000)]
    page_urls = (f"https://{host.upper()}{path}?q=/x" for host, path in addresses)
    allowlist, blocklist = (
        list(map("".join, rule_list)) for rule_list in rules.values()
    )
    classified = rows_of(
        urls.classify_urls(
            table(spark, enumerate(page_urls), PAGE_SCHEMA), allowlist, blocklist
        )
    )
    assert [row[1:] for row in classified] == [
        brute_force_classify(*address) for address in addresses
    ]
    assert len({row[3] for row in classified}) > 20


def test_handles_edge_case_rows_and_empty_input(spark):
    long_path = "/a" * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, "a.org/"),
        (4, f"x://É.org{long_path}"),
        *[(None, "://")] * 2,
    ]
    conflicting_columns = dict.fromkeys(["host", "path", "rule", "best", "id"], lit(0))
    pages_df = table(spark, rows, PAGE_SCHEMA).withColumns(conflicting_columns)
    assert rows_of(urls.classify_urls(pages_df, block=["org/a"])) == [
        *((page_id, "", "", None, "allow") for page_id in (None, None, 1, 2, 3)),
        (4, "É.org", long_path, "org/a", "block"),
    ]
    assert set(rows_of(urls.classify_urls(pages_df), "rule", "verdict")) == {
        (None, "allow")
    }
    assert urls.classify_urls(table(spark, [], PAGE_SCHEMA), ["org/"]).isEmpty()


@pytest.mark.parametrize("rule", ["", "/path", "https://a.org/"])
def test_rejects_rule_with_scheme_or_missing_host(spark, rule):
    with pytest.raises(InputError):
        urls.classify_urls(table(spark, [], PAGE_SCHEMA), [rule])
