"""Test the URL rule index against brute-force matching. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from haggle.llm.queries import SITE_RULES, url_verdicts
from haggle.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCKED_HOST_RULES,
    drop_blocked,
    judge_urls,
    build_pattern_rule,
    build_rule_index,
    build_rule_table,
    build_site_rule,
    build_site_rule_table,
    count_token_frequencies,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    has_python_operator,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    run_reference_sql,
    make_dataframe,
    get_physical_plan,
)

SITES_SCHEMA = "verdict STRING, host STRING, path STRING"


@pytest.fixture(params=["sent", "joined"])
def short_and_long_lists(request, monkeypatch):
    """Run once with the default broadcast threshold and once with every rule list treated as too large to broadcast."""
    if request.param == "joined":
        monkeypatch.setattr("haggle.llm.url_filter.BROADCAST_BYTES", -1)


def test_sample_page_verdicts_match_reference_sql(spark, data_dir):
    verdicts_df = url_verdicts(spark, data_dir)
    assert_rows_equal(
        verdicts_df, run_reference_sql("url_verdicts", data_dir, ["pages"]).to_pylist()
    )
    plan = get_physical_plan(verdicts_df)
    assert (
        not has_python_operator(plan) and "Exchange" not in plan and "html" not in plan
    )


@pytest.mark.usefixtures("short_and_long_lists")
def test_handles_edge_case_urls(spark):
    long_path = "/" + "x/" * 100_000
    cases = [
        (None, "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        ("casino.example.com/de/", "", "", None, ALLOW),
        (
            "HTTP://WWW.Example.ORG/es/a?b#c",
            "www.example.org",
            "/es/a",
            "example.org/es/",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?to=x://y.com/de/", "example.org", "", None, ALLOW),
        ("x\n://com/de/\n", "com", "/de/\n", "com/de/", BLOCK),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, ALLOW),
        ("http://É-Casino.net/", "É-casino.net", "/", None, BLOCK),
        ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/", ALLOW),
        ("http://roads.net/casino", "roads.net", "/casino", None, ALLOW),
        (f"http://ads.net{long_path}", "ads.net", long_path, None, BLOCK),
    ] * 2
    pages = with_conflicting_columns(
        make_dataframe(spark, [case[:1] for case in cases], "url STRING")
    )
    verdicts_df, allowed_df = (
        transform(pages, SITE_RULES + BLOCKED_HOST_RULES)
        for transform in (judge_urls, drop_blocked)
    )
    assert_rows_equal(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), cases
    )
    assert_conflicting_columns_preserved(verdicts_df)
    assert allowed_df.columns == pages.columns and allowed_df.count() == sum(
        case[-1] == ALLOW for case in cases
    )


@pytest.mark.usefixtures("short_and_long_lists")
def test_rule_index_matches_brute_force_search(spark):
    rng = random.Random(0)
    fragments = ["ad", "ads", "AD", "x", "7", "shop", "é", *"/.-?="]
    urls = [
        "s://" + "".join(rng.choices(fragments, k=rng.randrange(12)))
        for _ in range(3000)
    ]
    patterns = {
        "".join(rng.choices([*fragments, *"^^^*"], k=6)) + rng.choice(["", "", "|"])
        for _ in range(1500)
    }
    verdicts = {
        pattern: rng.choice([ALLOW, BLOCK, BLOCK]) for pattern in sorted(patterns)
    }
    symbol_to_regex = {"*": ".*", "^": "(?!(?<=[a-z0-9])[a-z0-9])", "|": "$"}
    regexes = {
        pattern: re.compile(
            "".join(symbol_to_regex.get(c, re.escape(c)) for c in pattern.lower())
        )
        for pattern in verdicts
    }

    def match_brute_force(url: str) -> tuple:
        matches = [
            pattern
            for pattern, regex in regexes.items()
            if regex.search(url[4:].lower())
        ]
        best_match = max(
            matches,
            key=lambda pattern: (verdicts[pattern] == ALLOW, len(pattern), pattern),
            default=None,
        )
        return url, best_match, verdicts.get(best_match, ALLOW)

    rules = [
        build_pattern_rule(verdict, pattern) for pattern, verdict in verdicts.items()
    ]
    expected = list(map(match_brute_force, urls))
    assert_rows_equal(
        judge_urls(make_dataframe(spark, zip(urls), "url STRING"), rules).select(
            "url", "pattern", "verdict"
        ),
        expected,
    )
    assert len({pattern for _, pattern, _ in expected}) > 50


def test_rules_are_indexed_by_least_frequent_token(spark):
    pages = make_dataframe(
        spark, [("s://shop.example/ad",)] * 3 + [("s://news.example/ad",)], "url STRING"
    )
    rules = [build_site_rule(BLOCK, "news.example", "/ad/part")]
    rules += [build_pattern_rule(BLOCK, "^shop^*/ad|"), build_pattern_rule(BLOCK, "ad")]
    frequencies = count_token_frequencies(pages, rules)
    assert frequencies == {"shop": 3, "news": 1, "example": 4, "ad": 4}
    assert sorted(
        entry["token"]
        for bucket in build_rule_index(rules, frequencies)
        for entry in bucket
    ) == ["", "news", "shop"]


@pytest.mark.usefixtures("short_and_long_lists")
def test_handles_empty_inputs_and_tied_or_invalid_rules(spark):
    pages = make_dataframe(spark, [("s://a.b/",)], "url STRING")
    assert judge_urls(pages.limit(0), SITE_RULES).isEmpty()
    assert judge_urls(pages, [], default=BLOCK).first().verdict == BLOCK
    assert (
        judge_urls(pages, [build_site_rule(BLOCK, "b"), build_site_rule(ALLOW, "b")])
        .first()
        .verdict
        == BLOCK
    )
    with pytest.raises(ValueError):
        build_site_rule(BLOCK, "Example.org")


@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_accepts_blocklist_as_dataframe(spark):
    blocklist_df = spark.range(0, 40_000, 2).select(
        F.lit(BLOCK), F.format_string("site%d.com", "id"), F.lit(None)
    )
    allowlist_df = make_dataframe(
        spark,
        [(ALLOW, "site4.com", "/a+b(é)\\"), (ALLOW, "site6.com", "")] * 2,
        SITES_SCHEMA,
    )
    rules = build_site_rule_table(allowlist_df.union(blocklist_df)).unionByName(
        build_rule_table(spark, BLOCKED_HOST_RULES)
    )
    cases = [
        ("s://www.Site2.com/x", "site2.com", BLOCK),
        ("s://site3.com/site2.com", None, ALLOW),
        ("s://site2-com/", None, ALLOW),
        ("s://site4.com/a+b(é)\\c", "site4.com/a+b(é)\\", ALLOW),
        ("s://site4.com/aabé", "site4.com", BLOCK),
        ("s://poker.net/", None, BLOCK),
        (None, None, ALLOW),
        *[("s://site6.com", "site6.com", BLOCK)] * 50,
    ]
    verdicts_df = judge_urls(
        with_conflicting_columns(
            make_dataframe(spark, [case[:1] for case in cases], "url STRING")
        ),
        rules,
    )
    assert_rows_equal(verdicts_df.select("url", "rule", "verdict"), cases)
    assert_conflicting_columns_preserved(verdicts_df)
    assert not has_python_operator(get_physical_plan(verdicts_df))


@pytest.mark.parametrize(
    "site",
    [(BLOCK, "Example.org", "/"), (BLOCK, None, "/"), ("deny", "example.org", "/")],
)
def test_invalid_rule_row_fails_job(spark, site):
    with pytest.raises(PySparkException, match="Not a verdict"):
        judge_urls(
            make_dataframe(spark, [("s://a.b/",)], "url STRING"),
            build_site_rule_table(make_dataframe(spark, [site], SITES_SCHEMA)),
        )
