"""Test URL filters against a brute-force reference implementation. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from hitparade.llm import jobs
from hitparade.llm.bloom_cascade import BloomCascade
from hitparade.llm.url_filter import (
    ALLOW,
    BLOCK,
    drop_blocked,
    judge_urls,
    create_rules_df,
)
from tests.llm.support import run_sql
from tests.support import (
    assert_same_table,
    bag,
    data_dir,
    get_physical_plan,
    list_scratch_tables,
)

RULE_SCHEMA = "verdict string, host string, path string"


def reference_verdict(url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, ALLOW))[2:]


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(60_000).select(
        "id", F.concat(F.lit("key "), "id").alias("key")
    )
    is_member = F.col("id") % 7 == 0
    key = F.col("key")
    cascade = BloomCascade.of(universe_df.where(is_member), universe_df)
    errors = (
        cascade.levels[0].may_hold(key) != is_member,
        cascade.contains(key) != is_member,
    )
    n_first_level_errors, n_cascade_errors = universe_df.agg(
        *map(F.count_if, errors)
    ).first()
    assert n_first_level_errors > 500 and n_cascade_errors == 0
    assert len(cascade.levels) > 2 and cascade.n_bits < 11 * 60_000 / 7


@pytest.mark.parametrize("rules_per_pass", [10_000, 200])
def test_longest_matching_rule_takes_precedence(spark, table, rules_per_pass):
    rng = random.Random(rules_per_pass)

    def random_host(n_labels):
        return ".".join(rng.choices(["a", "b", "ab", "org", "é"], k=n_labels))

    def random_path(length):
        return f"/{''.join(rng.choices('ab/é', k=9))}"[:length]

    verdicts = rng.choices([ALLOW, BLOCK], k=500)
    rules = [
        (verdict, random_host(rng.randint(1, 3)), random_path(rng.randint(2, 5)))
        for verdict in verdicts
    ]
    rules += [(BLOCK, "a.b", ""), (ALLOW, "b.a.b", "/")]
    urls = [
        f"x://{random_host(rng.randint(1, 5))}{random_path(rng.randint(0, 8))}"
        for _ in range(3000)
    ]
    pages_df = table("url string", zip(urls + urls[:1] * 1500))
    scratch_before = list_scratch_tables(spark)
    verdicts_df = judge_urls(
        pages_df, table(RULE_SCHEMA, rules), rules_per_pass=rules_per_pass
    )
    expected = {url: (url, *reference_verdict(url, rules)) for url in urls}
    assert bag(verdicts_df) == bag(expected[row.url] for row in pages_df.collect())
    assert len(list_scratch_tables(spark) - scratch_before) == (
        rules_per_pass < len(rules)
    )


def test_handles_edge_case_urls_and_column_names(spark, table):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://org",
        "x://org?/",
        "x://ORG/#/",
        "x://notorg/",
    ]
    urls += [
        "a://Ä.Example.ORG/es/x?to=b://c.com/de/",
        "x://example.org:80/es/",
        "x://a.com/DE/",
    ]
    urls += [
        "x://\n.com/de/\n",
        f"x://{'a.' * 50_000}example.org/en/1{'0' * 100_000}",
        None,
    ]
    schema = (
        "url string, host string, best string, key string, row string, `a.b` string"
    )
    pages_df = table(schema, [(url, *"vwxyz") for url in urls])
    rules_df = create_rules_df(spark, jobs.URL_RULES)
    expected = [(url, *"wxyz", *reference_verdict(url, jobs.URL_RULES)) for url in urls]
    assert bag(judge_urls(pages_df, rules_df)) == bag(expected)
    allowed = [(row[0], *"vwxyz") for row in expected if row[-1] == ALLOW]
    assert (
        bag(drop_blocked(pages_df, rules_df)) == bag(allowed)
        and len(allowed) == len(urls) - 3
    )


def test_handles_malformed_and_conflicting_rules(table):
    rules = [(ALLOW, "A.org", None), (ALLOW, "b.org", "/"), (BLOCK, "b.org", "/")]
    rules += [(None, "org", ""), (ALLOW, "c.org/", "")]
    rules += [
        (ALLOW, None, "/"),
        (ALLOW, "", ""),
        (ALLOW, "c.or", "g/"),
        ("maybe", "c.org", ""),
    ]
    pages_df = table("url string", [(f"x://{name}.org/",) for name in "abc"])
    verdicts_df = judge_urls(pages_df, table(RULE_SCHEMA, rules), default=BLOCK).select(
        "rule", "verdict"
    )
    assert verdicts_df.collect() == [("a.org", ALLOW), ("b.org/", BLOCK), (None, BLOCK)]


def test_handles_empty_inputs(spark, table):
    assert (
        judge_urls(
            table("url string"), create_rules_df(spark, jobs.URL_RULES)
        ).collect()
        == []
    )
    verdicts_df = judge_urls(
        table("url string", [("x://org/",)]), create_rules_df(spark, [])
    )
    assert verdicts_df.collect() == [("x://org/", "org", "/", None, ALLOW)]


def test_job_matches_reference_sql_without_joins_shuffles_or_python_udfs(spark):
    verdicts_df = jobs.url_verdicts(spark, data_dir("sf0.1"))
    assert not re.search(
        "Join|Exchange|Python|Arrow|RDD", get_physical_plan(verdicts_df)
    )
    assert_same_table(
        verdicts_df.toArrow(), run_sql(data_dir("sf0.1"), jobs.URL_VERDICTS_SQL)
    )
