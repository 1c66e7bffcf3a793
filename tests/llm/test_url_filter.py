"""Test URL rule matching against a brute-force scan of the rules. All hosts are synthetic."""

import random

import pytest

from moodline.llm import queries, queries_sql
from moodline.llm.url_filter import apply_url_rules
from tests.llm.corpora import sort_rows, table, with_conflicting_columns
from tests.support import assert_same_rows, run_sql, sample_data


def rule_table(spark, rules):
    return spark.createDataFrame(rules, "host STRING, path STRING, verdict STRING")


@pytest.fixture(scope="module")
def standard_rules(spark):
    return rule_table(spark, [tuple(rule.values()) for rule in queries.URL_RULES])


def test_parses_and_classifies_example_urls(spark, standard_rules):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "HTTP://WWW.Example.NET/en/X?a=/b#c": (
            "www.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://É.example.com/de/\nx": (
            "É.example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        "x://a.org#/fr/ http://b.net/": ("a.org", "", None, "allow"),
        "://a.org/fr/"
        + "x" * 100_000: ("a.org", "/fr/" + "x" * 100_000, "org/fr/", "allow"),
    }
    pages = with_conflicting_columns(
        table(spark, enumerate(cases), "page_id", "url"), "host key verdict id range_no"
    )
    expected = [(page_id, *fields) for page_id, fields in enumerate(cases.values())]
    assert sort_rows(
        apply_url_rules(pages, with_conflicting_columns(standard_rules, "key id"))
    ) == sort_rows(expected)


def test_nested_rules_match_brute_force_across_range_partitions(spark):
    rng = random.Random(1)

    def random_host() -> str:
        return ".".join(
            rng.choices(["a", "ab", "a-b", "a0", "b", "é", "😀"], k=rng.randint(1, 4))
        )

    def random_path() -> str:
        return "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 3)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [(random_host(), random_path()) for _ in range(1500)] + [
        ("b.a", random_path()) for _ in range(750)
    ]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                best_rule and best_rule[0] + best_rule[1],
                best_rule[2] if best_rule else "block",
            )
        )
    pages = table(
        spark,
        ((page_id, f"http://{''.join(url)}") for page_id, url in enumerate(urls)),
        "page_id",
        "url",
    )
    classified = apply_url_rules(pages, rule_table(spark, rules), default="block")
    assert sort_rows(classified) == sort_rows(expected)
    assert (
        classified.filter("host = 'b.a'")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        >= 2
    )


def test_handles_duplicate_rows_null_ids_and_invalid_rules(spark):
    rules = [
        ("a", None, "allow"),
        ("A", "", "block"),
        ("a", "", "allow"),
        (None, "/", "allow"),
        ("a", "/", None),
    ]
    pages = table(
        spark, [(None, "x://a/"), (1, "x://a"), (1, "x://a")], "page_id", "url"
    )
    expected = [
        (None, "a", "/", "a", "block"),
        (1, "a", "", "a", "block"),
        (1, "a", "", "a", "block"),
    ]
    assert sort_rows(apply_url_rules(pages, rule_table(spark, rules))) == sort_rows(
        expected
    )


def test_handles_empty_pages_or_rules(spark, standard_rules):
    assert (
        apply_url_rules(table(spark, [], "page_id", "url"), standard_rules).count() == 0
    )
    pages = table(spark, [(1, "x://a")], "page_id", "url")
    assert sort_rows(apply_url_rules(pages, rule_table(spark, []))) == [
        (1, "a", "", None, "allow")
    ]


def test_query_matches_reference_sql(spark):
    data_dir = sample_data("sf0.01")
    assert_same_rows(
        queries.classify_page_urls(spark, data_dir),
        run_sql(data_dir, queries_sql.URL_VERDICTS),
    )
