"""URL filter tests, checked against brute-force rule matching. All URLs are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.corpus import with_extra_columns, run_sql_on_pages, table
from tests.support.tables import assert_same_rows, assert_same_table, to_tuples
from tracetally.jobs.catalog import load_equivalent_sql
from tracetally.llm.__main__ import main
from tracetally.llm.queries import URL_RULES, url_verdicts
from tracetally.llm.web.url_filter import classify_urls

LONG_HOST = "a." * 50_000 + "com"
LONG_PATH = "/de/" + "x/" * 50_000
# Each case is a URL followed by its expected host, path, rule and verdict.
CASES = [
    (
        "https://A.Example.ORG/en/12?q#f",
        "a.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.com?to=/de/", "example.com", "", None, "allow"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("://com/de/a://b\nc", "com", "/de/a://b\nc", "com/de/", "block"),
    ("http://É.example.com/fr/", "É.example.com", "/fr/", "com/fr/", "allow"),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "com/de/", "block"),
    *((url, "", "", None, "allow") for url in (None, "", "example.com/de/", "http://")),
]


def run_url_filter(spark, pages, rules=URL_RULES, **options):
    pages = with_extra_columns(table(spark, "page_id bigint, url string", pages))
    rules = table(spark, "host string, path string, verdict string", rules)
    return classify_urls(pages, rules, **options)


def test_url_parsing_rule_precedence_and_edge_cases(spark):
    cases_with_ids = [*enumerate(CASES), (0, CASES[0]), (0, CASES[1]), (None, CASES[0])]
    result = run_url_filter(
        spark, [(page_id, case[0]) for page_id, case in cases_with_ids]
    )
    assert_same_rows(result, [(page_id, *case[1:]) for page_id, case in cases_with_ids])


def test_prefix_collisions_and_tied_rules_match_brute_force(spark):
    rng = Random(0)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("ab/", k=rng.randint(1, 4)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    pages = [random_host_and_path() for _ in range(500)]

    def find_best_match(host: str, path: str) -> tuple:
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches, default=(0, 0, "block", None))[2:]

    urls = enumerate(f"x://{host}{path}" for host, path in pages)
    result = run_url_filter(spark, urls, rules, default="block", prefix_bytes=1)
    expected = [
        (page_id, *find_best_match(*page)) for page_id, page in enumerate(pages)
    ]
    assert_same_rows(result.select("page_id", "verdict", "rule"), expected)


def test_empty_tables_and_edge_case_rules(spark):
    page = [(1, "x://a.test")]
    assert to_tuples(run_url_filter(spark, [])) == []
    assert to_tuples(run_url_filter(spark, page, [])) == [
        (1, "a.test", "", None, "allow")
    ]
    rules = [(None, "/", "block"), ("a.test", "", None), ("TEST", None, "block")]
    assert to_tuples(run_url_filter(spark, page, rules)) == [
        (1, "a.test", "", "test", "block")
    ]
    with pytest.raises(Exception, match="unknown verdict"):
        run_url_filter(spark, page, [("test", "/", "maybe")])


def test_cli_output_matches_sql_on_sample_pages(spark, sample_dir, tmp_path):
    main(["url_verdicts", "--data", sample_dir, "--output", f"{tmp_path}/verdicts"])
    expected = run_sql_on_pages(sample_dir, load_equivalent_sql(url_verdicts))
    assert_same_table(spark.read.parquet(f"{tmp_path}/verdicts"), expected)
