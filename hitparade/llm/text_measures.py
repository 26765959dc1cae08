"""Document-level text metrics for heuristic filters and weights.

All metrics use only built-in DataFrame functions. Null text is treated as empty, and a word is a
case-sensitive run of characters other than ASCII whitespace.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.llm.kernels.words import WORD_PATTERN
from hitparade.operators.joins import lookup_join
from hitparade.sources.scratch import materialize

_SYMBOL_PATTERN = "[#$%&*|]"

# Characters typical of prose: non-uppercase letters, whitespace and common punctuation.
_PLAIN_TEXT_PATTERN = r"[a-z\s.,;:?'\"()\-\p{Ll}\p{Lo}\p{M}]++"

# Fraction of non-prose characters at which a text's weight is halved.
_WEIGHT_HALVING_RATIO = 0.07

# By Heaps' law, prose of n words has at least about n ** _DIVERSITY_EXPONENT distinct words.
_DIVERSITY_EXPONENT = 0.75

_FRAGMENT_WORDS = 50


def word_counts(text: Column) -> Column:
    """Return a struct of ``n_words`` and ``n_distinct_words``, splitting the text only once."""

    def count_words(words: Column) -> Column:
        n_distinct = F.size(F.array_distinct(words))
        return F.struct(
            F.size(words).alias("n_words"), n_distinct.alias("n_distinct_words")
        )

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)
    return _evaluate_once(words, count_words)


def prose_weight(text: Column) -> Column:
    """Return a heuristic quality weight from 0 to 1 for how closely a text resembles prose.

    Penalizes a high fraction of capitals, digits and symbols, repeated words, and short fragments.
    A text with no words has weight 0.
    """

    def score_word_counts(counts: Column) -> Column:
        n_words = F.greatest(counts["n_words"], F.lit(1))
        one = F.lit(1.0)
        diversity = F.least(
            counts["n_distinct_words"] / n_words**_DIVERSITY_EXPONENT, one
        )
        return diversity**2 * F.least(n_words / _FRAGMENT_WORDS, one)

    non_prose_ratio = F.try_divide(
        F.length(F.regexp_replace(text, _PLAIN_TEXT_PATTERN, "")), F.length(text)
    )
    char_score = 1 / (1 + (F.zeroifnull(non_prose_ratio) / _WEIGHT_HALVING_RATIO) ** 4)
    return char_score * _evaluate_once(word_counts(text), score_word_counts)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive value that Spark would otherwise recompute at each use."""
    return F.transform(F.array(value), func)[0]


def compute_text_metrics(
    documents: DataFrame, extra_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute one narrow row of metrics per row of ``documents``, in a single pass over the texts.

    Returns ``doc_id``, the ``extra_cols``, ``n_words``, ``n_distinct_words``, ``n_chars`` (code
    points), ``n_capitals`` (A-Z), ``has_symbol`` (any of ``#$%&*|``), and ``is_copy``: whether a
    smaller ``doc_id`` has the same text. Rows with a null id neither are nor have duplicates, and
    rows with the same id are not duplicates of each other. Empty input gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    metrics = documents.select(
        "doc_id",
        *(value.alias(name) for name, value in (extra_cols or {}).items()),
        word_counts(text).alias("words"),
        F.char_length(text).cast("bigint").alias("n_chars"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("bigint").alias("n_capitals"),
        text.rlike(_SYMBOL_PATTERN).alias("has_symbol"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    metrics = materialize(metrics, "measures")
    originals = (
        metrics.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
        .where(F.col("original") < F.col("last"))
    )
    counts = {
        name: F.col("words")[name].cast("bigint")
        for name in ("n_words", "n_distinct_words")
    }
    return (
        lookup_join(metrics, materialize(originals.drop("last"), "originals"), "digest")
        .withColumns(counts)
        .withColumn(
            "is_copy", F.coalesce(F.col("doc_id") > F.col("original"), F.lit(False))
        )
        .drop("words", "digest", "original")
    )
