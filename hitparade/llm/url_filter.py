"""URL filtering by host and path allowlists and blocklists, using only DataFrame functions.

A rule's key is its host followed by its path, such as ``example.org/shop/``. Each URL has a
candidate key for every parent domain and path prefix whose length occurs in the rules. A Bloom
filter cascade, whose universe is all candidate keys in the corpus, gives an exact membership test
for rule keys. A second cascade, over the rules, identifies the block rules. Pages are never joined
or shuffled, so skewed hosts add no cost.
"""

import math
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm.bloom_cascade import BloomCascade
from hitparade.llm.corpus import ROW_COLUMN, unpack_row, pack_row
from hitparade.operators.ranges import array_literal
from hitparade.sources.scratch import materialize, release, releases_intermediates

ALLOW, BLOCK = "allow", "block"

# Limits the Bloom filter cascades to about 30 MB per executor.
RULES_PER_PASS = 2**21

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_BEST_MATCH_TYPE = (
    "struct<length: int, host_length: int, rule: string, blocks: boolean>"
)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``."""
    return _lower_ascii(
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of ``(verdict, host, path)`` tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


@releases_intermediates
def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add or replace the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has columns ``verdict``, ``host`` and ``path``. A rule matches its host and all
    subdomains if its path, which may be empty or null, is a prefix of the URL's path. The longest
    key takes precedence, then the longer host; for the same key, block overrides allow. If no rule
    matches, ``rule`` is null and the verdict is ``default``. Rules with a missing host or an
    unknown verdict are ignored.

    Returns one row per input row, including duplicates. A URL that is null or lacks ``://`` has an
    empty host and path, and URLs are never truncated. Either input may be empty. The URLs are
    scanned three times per ``rules_per_pass`` rules, so they must be deterministic.
    """
    rules = materialize(_build_rule_keys(rules), "rules")
    n_passes = math.ceil(rules.count() / rules_per_pass)
    url = F.col(ROW_COLUMN)["url"].cast("string")
    best_match = F.col("best")
    df = pages.select(pack_row(pages))
    previous_dfs = []
    df = df.withColumns(
        {
            "host": url_host(url),
            "path": url_path(url),
            "best": F.lit(None).cast(_BEST_MATCH_TYPE),
        }
    )
    for pass_index in range(n_passes):
        if pass_index:
            df = materialize(df, "judged")
            release(*previous_dfs)
            previous_dfs = [df]
        df = _update_longest_match(
            df, rules.where(F.pmod(F.hash("key"), F.lit(n_passes)) == pass_index)
        )
    verdict = (
        F.when(best_match.isNull(), default)
        .when(best_match["blocks"], BLOCK)
        .otherwise(ALLOW)
    )
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": best_match["rule"],
        "verdict": verdict,
    }
    return unpack_row(df, new_columns)


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the rows whose ``url`` is allowed by ``judge_urls``, with columns unchanged."""
    with_verdicts = judge_urls(pages.select("url", pack_row(pages)), rules, default)
    return unpack_row(with_verdicts.where(F.col("verdict") == ALLOW), {})


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by ``key``, with host label count, path length and block flag."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    )
    return (
        rules.where(is_valid & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(F.concat(host, path), _count_host_labels(host), F.length(path))
        .agg(F.bool_or(F.col("verdict") == BLOCK))
        .toDF("key", "n_labels", "path_length", "blocks")
    )


def _count_host_labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _url_keys(rules: DataFrame) -> Column:
    """Build a row's candidate keys for the host depths and path lengths present in ``rules``."""
    host, path = F.col("host"), F.col("path")
    depths, lengths = rules.agg(
        F.collect_set("n_labels"), F.collect_set("path_length")
    ).first()
    depths = F.filter(
        array_literal(depths).cast("array<int>"),
        lambda n: n <= _count_host_labels(host),
    )
    lengths = F.filter(
        array_literal(lengths).cast("array<int>"), lambda n: n <= F.length(path)
    )

    def build_domain_keys(depth: Column) -> Column:
        domain = F.call_function("substring_index", host, F.lit("."), -depth)
        return F.transform(
            lengths, lambda length: F.concat(domain, F.left(path, length))
        )

    return F.flatten(F.transform(depths, build_domain_keys))


def _update_longest_match(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Set ``best`` to the longer of its current value and the row's longest match in ``rules``."""

    def build_match(key: Column) -> Column:
        lengths = F.length(key), F.length(F.substring_index(key, "/", 1))
        return F.struct(*lengths, key, block_filter.contains(key)).cast(
            _BEST_MATCH_TYPE
        )

    keys = _url_keys(rules)
    rule_filter = BloomCascade.of(
        rules, universe=df.select(F.explode_outer(keys).alias("key"))
    )
    block_filter = BloomCascade.of(rules.where("blocks"), universe=rules)
    matches = F.transform(
        F.filter(keys, lambda key: rule_filter.contains(key)), build_match
    )
    return df.withColumn("best", F.greatest("best", F.array_max(matches)))
