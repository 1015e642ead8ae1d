"""Tests for URL filtering against a linear scan of all rules. All URLs are synthetic."""

import random
import re

import pytest

from tallyweir.llm import queries, queries_sql
from tallyweir.llm.url_filter import apply_url_rules
from tests.compare import assert_matches_sql, sort_rows, rows
from tests.llm.corpus import table, with_conflicting_columns


def get_url_verdicts(spark, pages, rules=queries.URL_RULES, **options):
    pages = table(spark, pages, "page_id long, url string")
    pages = with_conflicting_columns(
        pages, "host", "RULE", "page", "pages", "best", "prefix"
    )
    rules = table(spark, rules, "host string, path string, verdict string")
    return rows(
        apply_url_rules(pages, rules, **options),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )


def test_edge_case_urls(spark):
    long_host = "a." * 20_000 + "org"
    long_path = "/" + "x/" * 100_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?q=/es/": ("example.org", "", None, "allow"),
        "HTTP://A.Example.ORG/es/#x": (
            "a.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "://example.org/en/15?a=b": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://É.com/de/\nx://com/fr/": (
            "É.com",
            "/de/\nx://com/fr/",
            "com/de/",
            "block",
        ),
        "file:///es/": ("", "/es/", None, "allow"),
        f"http://{long_host}{long_path}": (long_host, long_path, "org/", "allow"),
    }
    assert get_url_verdicts(spark, enumerate(cases)) == [
        (n, *row) for n, row in enumerate(cases.values())
    ]


def test_ties_nulls_and_duplicates(spark):
    rules = [
        ("a.b", "/", "allow"),
        ("B", "/cd", "block"),
        ("b", "/cd", "block"),
        ("c", None, "allow"),
        (None, "/", "block"),
        ("d", "/", None),
    ]
    pages = [
        (1, "x://a.b/cd"),
        (1, "x://a.b/cd"),
        (1, "x://c"),
        (None, "x://a.b/"),
        (2, "x://d/"),
    ]
    assert get_url_verdicts(spark, pages, rules, default="block") == [
        (1, "a.b", "/cd", "b/cd", "block"),
        (1, "a.b", "/cd", "b/cd", "block"),
        (1, "c", "", "c", "allow"),
        (2, "d", "/", None, "block"),
        (None, "a.b", "/", "a.b/", "allow"),
    ]


def test_matches_reference_with_prefix_collisions_and_shuffle_join(spark, tight_limits):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices("abcd", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    pages, expected = [], []
    for page_id, (host, path) in enumerate(
        generate_host_and_path() for _ in range(500)
    ):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        ranked = [(len(h + p), verdict, h + p) for h, p, verdict in matching_rules]
        _, verdict, rule = max(ranked, default=(0, "allow", None))
        pages.append((page_id, f"http://{host}{path}"))
        expected.append((page_id, host, path, rule, verdict))
    assert get_url_verdicts(spark, pages, rules, prefix_bytes=1) == sort_rows(expected)


def test_rejects_invalid_rule(spark):
    with pytest.raises(Exception, match="unusable URL rule"):
        get_url_verdicts(spark, [(1, "x://a/")], [("a", "/", "deny")])


def test_empty_input(spark):
    assert get_url_verdicts(spark, []) == []
    assert get_url_verdicts(spark, [(1, "x://org/")], rules=[]) == [
        (1, "org", "/", None, "allow")
    ]


def test_report_matches_sql_without_python_udfs(spark, medium_data):
    report = queries.url_verdicts(spark, medium_data)
    assert_matches_sql(report, medium_data, queries_sql.URL_VERDICTS_SQL)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop|html", plan)
