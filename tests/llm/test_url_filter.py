"""Test rule-based and vocabulary-based URL filtering on synthetic URLs."""

from pyspark.sql.functions import lit

from stowbook.llm.jobs import URL_RULES
from stowbook.llm.url_filter import ALLOW, BLOCK, Rule, Vocabulary, classify_urls
from tests.helpers import assert_same_rows, make_df


def make_pages_df(spark, cases):
    urls_df = make_df(spark, "url string", [case[:1] for case in cases]).coalesce(1)
    return urls_df.withColumns(
        {name: lit(0) for name in ("host", "rule", "findings", "verdict")}
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.ORG/es/x?q=/1#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        *[
            (
                "http://example.org/en/15",
                "example.org",
                "/en/15",
                "example.org/en/1",
                BLOCK,
            )
        ]
        * 2,
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://myexample.org/es/porn", "myexample.org", "/es/porn", "org/", ALLOW),
        ("http://example.org?to=/es/", "example.org", "", None, ALLOW),
        (
            "http://É.example.com/de/\n://x",
            "É.example.com",
            "/de/\n://x",
            "com/de/",
            BLOCK,
        ),
        ("://example.com:80/de/", "example.com:80", "/de/", None, ALLOW),
        ("example.com/de/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    classified_df = classify_urls(make_pages_df(spark, cases), URL_RULES)
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = [
        ("http://a.test/XXX2/", ["xxx"], BLOCK),
        ("http://a.test/" + "y" * 100_000 + "?q=%70orn", ["porn"], BLOCK),
        ("warez", ["warez"], BLOCK),
        ("http://sussex.test/maxxxim/épornó", [], ALLOW),
        ("http://casino.test/casino/casino", ["casino"], ALLOW),
        ("http://casino-bonus.test/", ["bonus", "casino"], BLOCK),
        ("http://a.test/free-hot-soup", ["free", "hot"], ALLOW),
        ("http://a.test/free-cash-prize", ["cash", "free", "prize"], BLOCK),
    ]
    classified_df = classify_urls(make_pages_df(spark, cases))
    assert_same_rows(classified_df.select("url", "findings.terms", "verdict"), cases)


def test_tied_rules_resolve_to_block_and_empty_inputs_are_handled(spark):
    rules = [Rule(ALLOW, "a.test"), Rule(BLOCK, "test", "/ab")]
    empty_vocabulary = Vocabulary([], {})
    classified_df = classify_urls(
        make_pages_df(spark, [("http://a.test/ab",)]), rules, empty_vocabulary
    )
    assert_same_rows(classified_df.select("rule", "verdict"), [("test/ab", BLOCK)])
    assert classify_urls(make_pages_df(spark, []), rules).collect() == []
