"""Tests for URL allow and block rules. The URLs are synthetic."""

from random import Random

from candlewick.llm.url_rules import find_matching_prefixes, apply_url_rules
from tests.llm.corpus import add_conflicting_columns, check_and_drop_conflicting_columns
from tests.support import assert_rows_equal


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def make_rules_df(spark, rules):
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def reference_best_match(host: str, path: str, rules: list[tuple]) -> tuple:
    matches = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    _, _, verdict, rule = max(matches, default=(0, 0, "allow", None))
    return rule, verdict


def test_url_rules_match_brute_force_reference(spark):
    rng = Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        path = "".join(rng.choices("/x1\U0010ffff", k=rng.randint(0, 4)))
        return host, rng.choice(["", "/", f"/{path}", f"/{path}"])

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = [generate_host_and_path() for _ in range(1000)] + [("a.b.a", "/x1")] * 500
    pages = make_pages_df(spark, [f"http://{host}{path}" for host, path in urls])
    expected = [
        (n, *url, *reference_best_match(*url, rules)) for n, url in enumerate(urls)
    ]
    assert len({row[3] for row in expected}) > 40
    assert_rows_equal(
        apply_url_rules(pages, make_rules_df(spark, rules)).drop("url"), expected
    )


def test_returns_only_matching_prefixes_for_each_key(spark):
    keys = ["a", "ab", "abc", "abd", "b"]
    prefixes = spark.createDataFrame(
        [(key, key) for key in keys], "key string, entry string"
    )
    probes = spark.createDataFrame(
        enumerate(["", "a", "abcd", "abe", "ac", "c"]), ["row", "key"]
    )
    expected = [[], ["a"], ["a", "ab", "abc"], ["a", "ab"], ["a"], []]
    assert_rows_equal(find_matching_prefixes(probes, prefixes), enumerate(expected))


def test_edge_case_urls_and_rules(spark):
    long_path = "/p" * 20_000
    rules = [
        ("Site.TEST", None, "allow"),
        ("site.test", "/p", "allow"),
        ("site.test", "/p", "block"),
        ("test", "/p/longer", "allow"),
        ("test", "/q/456", "block"),
        ("site.test", "/", "allow"),
        *[
            (None, "/", "block"),
            ("", "", "allow"),
            ("test", "", None),
            ("test", "", "maybe"),
        ],
    ]
    cases = {
        None: ("", "", None, "block"),
        "": ("", "", None, "block"),
        "site.test/p": ("", "", None, "block"),
        "HTTP://WWW.SITE.Test?x=/p": ("www.site.test", "", "site.test", "allow"),
        "a://site.test/P#/p": ("site.test", "/P", "site.test/", "allow"),
        "a://site.test/p\n?u=b://c": ("site.test", "/p\n", "site.test/p", "block"),
        "a://site.test/p/longer": ("site.test", "/p/longer", "test/p/longer", "allow"),
        "a://site.test/q/456": ("site.test", "/q/456", "site.test/", "allow"),
        "a://Évil-site.test/": ("Évil-site.test", "/", None, "block"),
        "a://site.test:80/": ("site.test:80", "/", None, "block"),
        f"a://site.test{long_path}": ("site.test", long_path, "site.test/p", "block"),
    }
    pages = make_pages_df(spark, cases)
    pages = add_conflicting_columns(pages.union(pages), "host", "verdict")
    rows = check_and_drop_conflicting_columns(
        apply_url_rules(
            pages, add_conflicting_columns(make_rules_df(spark, rules)), default="block"
        )
    )
    assert len(rows) == 2 * len(cases)
    for row in rows:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == cases[
            row["url"]
        ]


def test_bare_hosts_strips_userinfo_port_and_trailing_dots(spark):
    cases = {
        "a://bad.test:8080/x": ("bad.test", "block"),
        "a://me:p@ss@WWW.Bad.test.:/x": ("www.bad.test", "block"),
        "a://bad.test..": ("bad.test", "block"),
        "a://bad.test:80@good.test/@bad.test": ("good.test", "allow"),
        "a://[::1]:80/": ("[::1]", "block"),
        "a://[::1]/": ("[::1]", "block"),
        None: ("", "allow"),
    }
    rules = make_rules_df(
        spark, [("bad.test", None, "block"), ("[::1]", None, "block")]
    )
    result = apply_url_rules(make_pages_df(spark, cases), rules, bare_hosts=True)
    assert {row.url: (row.host, row.verdict) for row in result.collect()} == cases


def test_empty_tables(spark):
    assert apply_url_rules(
        make_pages_df(spark, []), make_rules_df(spark, [("a", "/", "block")])
    ).isEmpty()
    assert (
        apply_url_rules(make_pages_df(spark, ["a://b"]), make_rules_df(spark, []))
        .first()
        .verdict
        == "allow"
    )
