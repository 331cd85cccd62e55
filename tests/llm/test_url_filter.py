"""Tests for URL filtering rules and the Bloom filter cascade used to look them up."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import values
from tests.llm.corpora import get_physical_plan, with_conflicting_columns
from wakeledger.llm import bloom_cascade
from wakeledger.llm.bloom_cascade import BloomCascade
from wakeledger.llm.queries import URL_RULES
from wakeledger.llm.url_filter import classify_urls


def make_pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


def test_multi_level_cascade_is_exact_over_its_universe(spark):
    universe_df = spark.range(3000).selectExpr("id", "string(id % 1500) AS key")
    members_df = spark.range(0, 2000, 3).selectExpr("string(id) AS key")
    cascade = BloomCascade.of(members_df, universe_df, error_rate=1 / 4)
    assert len(cascade.levels) > 4
    matched_df = universe_df.filter(cascade.holds(col("key")))
    assert values(matched_df, "id") == [(n,) for n in range(0, 3000, 3)]
    assert members_df.filter(~cascade.holds(col("key"))).isEmpty()


def test_rejects_key_list_too_large_to_embed_in_plan(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "MAX_LISTED_KEYS", 2)
    keys = spark.range(3).selectExpr("string(id) AS key")
    with pytest.raises(ValueError, match="at most 2 keys"):
        BloomCascade.of(keys, keys)


def test_applies_longest_matching_rule_without_join(spark):
    long_path = "/en/" + "x" * 100_000
    www = "www.example.com"
    cases = [
        ("https://WWW.Example.COM/en/1?q=/x", www, "/en/1", f"{www}/en/", "allow"),
        (f"http://a.{www}/en/", f"a.{www}", "/en/", f"{www}/en/", "allow"),
        (
            "http://awww.example.com/en/#top",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://example.com" + long_path,
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://É.net/fr/://com/", "É.net", "/fr/://com/", "net/fr/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("http://internet/fr/", "internet", "/fr/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = with_conflicting_columns(make_pages(spark, [case[0] for case in cases]))
    classified_df = classify_urls(
        pages.withColumn("host", lit(1)), spark.sql(URL_RULES)
    )
    assert "Join" not in get_physical_plan(
        classified_df
    ) and "Exchange" not in get_physical_plan(classified_df)
    actual = values(classified_df, "page_id", "url", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == cases


def test_handles_tied_conflicting_and_invalid_rules(spark):
    rules = spark.createDataFrame(
        [
            ("A.org", None, "allow"),
            ("org", "/x", "block"),
            ("both.io", "/", "allow"),
            ("both.io", "/", "block"),
            (None, "/", "allow"),
            ("c.io", "/", None),
        ],
        "host string, path string, verdict string",
    )
    pages = make_pages(
        spark, ["h://a.org/x", "h://a.org", "h://b.org/xy", "h://both.io/", "h://c.io/"]
    )
    assert values(
        classify_urls(pages, rules, default="block"), "page_id", "rule", "verdict"
    ) == [
        (0, "a.org", "allow"),
        (1, "a.org", "allow"),
        (2, "org/x", "block"),
        (3, "both.io/", "block"),
        (4, None, "block"),
    ]
    assert set(values(classify_urls(pages, rules.limit(0)), "rule", "verdict")) == {
        (None, "allow")
    }


def test_random_rules_match_brute_force_reference(spark):
    rng = random.Random(0)

    def random_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_path_chars)))

    rules = {
        random_host_and_path(3, 2): rng.choice(["allow", "block"]) for _ in range(60)
    }
    urls = [
        "h://{}{}".format(*random_host_and_path(4, 4)) + rng.choice(["", "?x"])
        for _ in range(500)
    ]
    expected = []
    for page_id, url in enumerate(urls):
        host, path = re.match(r"h://([^/]*)([^?]*)", url).groups()
        matching_rules = (
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for (domain, prefix), verdict in rules.items()
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        )
        expected.append(
            (page_id, *max(matching_rules, default=(0, 0, None, "allow"))[2:])
        )
    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    rules_df = spark.createDataFrame(
        rule_rows, "host string, path string, verdict string"
    )
    assert (
        values(
            classify_urls(make_pages(spark, urls), rules_df),
            "page_id",
            "rule",
            "verdict",
        )
        == expected
    )
