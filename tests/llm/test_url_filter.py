"""Test URL filter verdicts against brute-force rule matching."""

import random
import re

import pytest

from tests.llm.corpus import collect, make_documents_df
from tests.support import assert_same_rows, make_df
from waystation.llm.queries import URL_RULES
from waystation.llm.url_filter import apply_url_rules


def judge(spark, urls, rules, **options):
    pages_df = make_documents_df(spark, enumerate(urls)).selectExpr(
        "*", "text AS url", "1 AS host"
    )
    rules = make_df(spark, "verdict string, host string, path string", rules)
    verdicts_df = apply_url_rules(pages_df, rules, **options).drop("url")
    return collect(verdicts_df, "host", "path", "rule", "verdict")


def test_handles_edge_case_urls(spark):
    long_path = "/en/" + "x" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://", "", "", None, "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        (
            "http://Ä.EXAMPLE.com/en/#x",
            "Ä.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        (
            "x://www.example.com/en/\n",
            "www.example.com",
            "/en/\n",
            "www.example.com/en/",
            "allow",
        ),
        (
            "://net/fr/\U0010ffff?u=http://com/",
            "net",
            "/fr/\U0010ffff",
            "net/fr/",
            "block",
        ),
        ("http://a.net/FR/", "a.net", "/FR/", None, "allow"),
        ("http://a.net/FR/", "a.net", "/FR/", None, "allow"),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
    ]
    actual = judge(spark, [case[0] for case in cases], URL_RULES)
    assert_same_rows(actual, [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)])


def test_nested_rules_match_reference_across_range_partitions(spark):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.shuffle.partitions", "7")

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-b", "b"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(200)
    ]
    urls = ["http://{}{}".format(*generate_host_and_path()) for _ in range(400)] + [
        "http://a.a/x"
    ] * 200
    expected = []
    for doc_id, url in enumerate(urls):
        host, path = re.match("http://([^/]*)(.*)", url).groups()
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for verdict, domain, prefix in [*rules, ("block", "b.b", "")]
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append(
            (
                doc_id,
                host,
                path,
                *max(matching_rules, default=(0, 0, None, "block"))[2:],
            )
        )
    edge_case_rules = [("block", "B.b", None), ("allow", None, "/"), (None, "a", "/")]
    assert_same_rows(
        judge(session, urls, rules + edge_case_rules, default="block"), expected
    )


@pytest.mark.parametrize(("urls", "rules"), [([], URL_RULES), (["a://b/c"], [])])
def test_handles_empty_urls_or_rules(spark, urls, rules):
    assert judge(spark, urls, rules) == [(0, "b", "/c", None, "allow")] * len(urls)
