"""All hosts and rules in these tests are synthetic."""

import random

import pyarrow as pa
import pytest

from shelfrank.llm import queries, url_filter
from shelfrank.llm.queries_sql import URL_VERDICTS_SQL
from shelfrank.llm.url_filter import build_rule_index, apply_url_rules, load_rule_index
from tests.helpers import assert_matches_sql, assert_rows_equal

RULES_SCHEMA = "host string, path string, verdict string"


def test_url_verdicts_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, medium_dir), URL_VERDICTS_SQL, medium_dir
    )


def test_edge_case_urls_get_expected_verdicts(table):
    expected = [
        (
            "HTTP://WWW.Example.NET/en/A?x=/de/",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://example.com/de#/", "example.com", "/de", None, "allow"),
        (
            "a://É.example.com/de/\n://b",
            "É.example.com",
            "/de/\n://b",
            "example.com/de/",
            "block",
        ),
        ("http://internet/", "internet", "/", None, "allow"),
        ("example.net/x", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            f"x://{'a.' * 50_000}net/{'b' * 50_000}",
            f"{'a.' * 50_000}net",
            f"/{'b' * 50_000}",
            "net/",
            "block",
        ),
    ]
    pages = table(
        [(row[0], 1, 2) for row in expected], "url string, host int, keys int"
    )
    verdicts_df = apply_url_rules(
        pages, build_rule_index(table(queries.URL_RULES, RULES_SCHEMA))
    )
    assert_rows_equal(verdicts_df.where("keys = 2").drop("keys"), expected)


@pytest.mark.parametrize(("digest_bits", "mounted"), [(64, True), (3, False)])
def test_rule_index_matches_brute_force_despite_hash_collisions(
    spark, table, configured, out_dir, monkeypatch, digest_bits, mounted
):
    rng = random.Random(0)

    def make_host_and_path():
        labels = rng.choices("abc", k=rng.randint(1, 4))
        segments = rng.choices("xé", k=rng.randint(0, 3))
        return ".".join(labels), "/".join(["", *segments])

    rules = [(*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)]
    urls = [make_host_and_path() for _ in range(400)]
    with configured({url_filter.PART_RULES.key: 7}):
        index = load_rule_index(
            spark,
            build_rule_index(table(rules, RULES_SCHEMA), out_dir, digest_bits).folder,
        )
    if not mounted:
        monkeypatch.setattr(url_filter, "mounted_path", {}.get)
    expected = []
    for host, path in urls:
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
                host,
                path,
                best_rule and best_rule[0] + best_rule[1],
                best_rule[2] if best_rule else "block",
            )
        )
    pages = table([(f"http://{host}{path}",) for host, path in urls], "url string")
    assert_rows_equal(
        apply_url_rules(pages, index, default="block").drop("url"), expected
    )


def test_url_is_hashed_only_for_rules_matching_its_host(table, monkeypatch):
    rules = [(f"site{n}.test", "/" + "a" * n, "block") for n in range(200)]
    index = build_rule_index(table(rules, RULES_SCHEMA))
    hashed = []
    original_digest = url_filter.xxh64_intdigest
    monkeypatch.setattr(
        url_filter,
        "xxh64_intdigest",
        lambda text, seed: hashed.append(text) or original_digest(text, seed),
    )
    hosts = table([("site3.test",), ("other.test",)], "host string").select(
        url_filter._host_keys(index).alias("keys")
    )
    probes = (
        hosts.selectExpr("keys", "transform(keys, key -> xxhash64(key))")
        .orderBy("keys")
        .toArrow()
    )
    parts = [url_filter._memory_map_part(index.folder, name) for name in index.files]
    columns = [column.combine_chunks() for column in probes.columns]
    matches = url_filter._match_longest_rules(
        parts, 64, *columns, pa.array(["/" + "a" * 300] * 2)
    )
    assert matches.field("rule").to_pylist() == [None, "site3.test/aaa"] and hashed == [
        b"site3.test/aaa"
    ]


def test_rule_without_path_matches_all_urls_on_host(table):
    index = build_rule_index(
        table([("a.test", None, "block"), ("a.test", "/open", "allow")], RULES_SCHEMA)
    )
    expected = [
        ("x://a.test?", "a.test", "block"),
        ("x://b.a.test/opener", "a.test/open", "allow"),
    ]
    pages = table([row[:1] for row in expected], "url string")
    assert_rows_equal(apply_url_rules(pages, index).drop("host", "path"), expected)


def test_handles_empty_rules_and_pages(table):
    index = build_rule_index(table([], RULES_SCHEMA))
    assert (
        apply_url_rules(table([("http://a/",)], "url string"), index).first().verdict
        == "allow"
    )
    assert apply_url_rules(table([], "url string"), index).isEmpty()


@pytest.mark.parametrize(
    "rule", [(None, "/", "block"), ("a", "b", "block"), ("a", "/", None)]
)
def test_rejects_invalid_rule(table, rule):
    with pytest.raises(ValueError, match="unusable URL rule"):
        build_rule_index(table([rule], RULES_SCHEMA))
