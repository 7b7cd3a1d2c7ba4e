import random

import pytest
from pyspark.sql.functions import col, size

from lakescout.llm import queries, queries_sql
from lakescout.llm.bloom_cascade import build_cascade, digest, digests_to_numpy
from lakescout.llm.url_filter import RULES_SCHEMA, apply_url_rules, with_candidate_keys
from tests.building import table
from tests.comparison import assert_same_rows, get_query_plan
from tests.llm.corpus import PAGES, run_corpus_sql, with_conflicting_columns


def run_url_filter(spark, urls, rules, **options):
    pages = table(
        spark, PAGES, ({"page_id": n, "url": url} for n, url in enumerate(urls))
    )
    result_df = apply_url_rules(
        with_conflicting_columns(pages),
        spark.createDataFrame(rules, RULES_SCHEMA),
        **options,
    )
    return [tuple(row)[1:] for row in result_df.orderBy("page_id").collect()]


def test_bloom_cascade_is_exact_for_keys_in_universe(spark):
    universe = spark.range(200_000).select("id", col("id").cast("string").alias("key"))
    cascade = build_cascade(universe.filter("id % 20 = 0"), universe)
    keys = (
        universe.select(digest(col("key")).alias("digest"), "id")
        .toArrow()
        .combine_chunks()
    )
    is_member = cascade.contains(digests_to_numpy(keys["digest"].chunk(0)))
    assert (is_member == (keys["id"].to_numpy() % 20 == 0)).all()
    assert len(cascade.levels) > 3
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 10_000
    with pytest.raises(ValueError, match="max_bytes"):
        build_cascade(universe, universe, max_bytes=100)


def test_matches_sql_on_sample_tables_without_join_or_shuffle(spark, large_tables):
    result_df = queries.url_verdicts(spark, large_tables)
    assert_same_rows(
        result_df, run_corpus_sql(queries_sql.URL_VERDICTS_SQL, large_tables)
    )
    assert "Join" not in get_query_plan(result_df) and "Exchange" not in get_query_plan(
        result_df
    )


def test_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "HTTP://WWW.Example.ORG/es/É?x#y": (
            "www.example.org",
            "/es/É",
            "example.org/es/",
            "block",
        ),
        "http://ÉX.org/ES/": ("Éx.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "a://com/de/b://org/\n": ("com", "/de/b://org/\n", "com/de/", "block"),
        f"x://{'a.' * 50_000}com/fr/": (
            "a." * 50_000 + "com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
    }
    assert (
        run_url_filter(spark, [*cases, *cases], queries.URL_RULES)
        == list(cases.values()) * 2
    )


def test_many_rules_match_brute_force(spark):
    rng = random.Random(3)

    def generate_host_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcdef", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xyz/", k=rng.randint(0, 5)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_path()) for _ in range(600)
    ]
    host_paths = [generate_host_path() for _ in range(1500)]
    expected = []
    for host, path in host_paths:
        matching_rules = [
            (len(rule_host + rule_path), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        expected.append((host, path, rule, verdict))
    urls = [f"https://{host}{path}" for host, path in host_paths]
    assert run_url_filter(spark, urls, rules, default="block") == expected


def test_candidate_keys_are_generated_only_for_hosts_with_rules(spark):
    rules = spark.range(5000).selectExpr(
        "concat(repeat('sub.', id % 4), 'site', id, '.example') AS host",
        "concat('/', repeat('p', id % 61)) AS path",
    )
    pages = spark.range(4990, 6000).selectExpr(
        "id",
        "concat('a.sub.sub.sub.site', id, '.example') AS host",
        "rpad('/', 80, 'p') AS path",
    )
    key_counts_df = with_candidate_keys(pages, rules).select(
        "id", size("keys").alias("keys")
    )
    assert dict(key_counts_df.filter("keys > 0").collect()) == dict.fromkeys(
        range(4990, 5000), 61
    )


def test_edge_case_rules_and_empty_input(spark):
    rules = [("allow", "A.com", None), ("block", "a.com", "")]
    rules += [(None, "com", "/"), ("block", None, "")]
    actual = run_url_filter(spark, ["x://w.a.com", "x://b.com/", None], rules)
    assert [row[2:] for row in actual] == [
        ("a.com", "block"),
        (None, "allow"),
        (None, "allow"),
    ]
    assert run_url_filter(spark, ["x://a.com/"], []) == [("a.com", "/", None, "allow")]
    assert run_url_filter(spark, [], rules) == []


def test_rule_does_not_match_other_host_with_same_concatenated_key(spark):
    pages = spark.createDataFrame(
        [(1, "http://shop.example/")], "page_id bigint, url string"
    )
    rows = [
        ("block", "shop.ex", "ample/"),
        ("block", "shop.example/", ""),
        ("allow", "b.c", "/"),
    ]
    rules = spark.createDataFrame(rows, RULES_SCHEMA)
    assert apply_url_rules(pages, rules).select("rule", "verdict").collect() == [
        (None, "allow")
    ]
