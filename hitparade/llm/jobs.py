"""Predefined jobs. Each takes a Spark session and an input directory and returns a DataFrame.

Jobs that train a model exclude one fold of the documents and flag it as ``held_out``, so the model
can be evaluated from the job's output. Where a job can be expressed in SQL, a ``*_SQL`` constant
next to it holds the equivalent DuckDB query, and the tests compare the two.

Tokenizer packages are imported lazily, so jobs that do not need them can run without them.
"""

import os
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm import tables
from hitparade.llm.exchange import store
from hitparade.llm.filter_audit import audit_filters
from hitparade.llm.interpolated_lm import score_documents
from hitparade.llm.kd_search import quantise, top_inner_products
from hitparade.llm.language import fit_language_identifier, predict_languages
from hitparade.llm.mixing import cyclic_weights, plan_mix
from hitparade.llm.near_duplicates import near_duplicate_groups
from hitparade.llm.quality import (
    QualityClassifier,
    fit_quality_classifier,
    score_quality,
)
from hitparade.llm.repeats import remove_spans, find_repeats, spanned_bytes
from hitparade.llm.spotsigs import SpotSigs, learn_anchors, find_duplicate_groups
from hitparade.llm.tasks import in_small_batches
from hitparade.llm.text_measures import compute_text_metrics, prose_weight
from hitparade.llm.toxicity import fit_toxicity_classifier, score_toxicity
from hitparade.llm.url_filter import ALLOW, BLOCK, judge_urls, create_rules_df

if TYPE_CHECKING:
    from hitparade.llm.bpe import WordBpe
    from hitparade.llm.tokenizer_pair import TokenizerPair

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
VOCABULARY_FILE = "word_bpe_49k.json"
ALIGNED_VOCABULARY_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
SOURCE_WEIGHTS = (3, 1, 2)

# Prose passages of over 50 words exceed this length; stock phrases and licence lines do not.
PASSAGE_BYTES = 256

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

VECTOR_SCALE = 64
QUERY_STRIDE = 20
N_NEIGHBOURS = 20


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether ``crc32(doc_id as string) % n_folds`` equals ``fold``; false for a null id."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return remainder.eqNullSafe(fold)


def _threshold_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _quality_held_out() -> Column:
    return in_fold(0, 5)


def train_quality_classifier(documents: DataFrame, data_dir: str) -> QualityClassifier:
    """Fit the quality classifier on the training folds, with good-quality labels as positives."""
    is_training = ~_quality_held_out()
    labels = tables.read_labels(documents.sparkSession, data_dir)
    positives = labels.where(is_training & (F.col("quality") == 1))
    return fit_quality_classifier(documents.where(is_training), positives)


@in_small_batches
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using a classifier trained with positive labels only."""
    documents = tables.read_documents(spark, data_dir)
    scored = score_quality(documents, train_quality_classifier(documents, data_dir))
    return _threshold_predictions(scored, _quality_held_out(), QUALITY_THRESHOLD)


@in_small_batches
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    documents = tables.read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    labels = tables.read_labels(spark, data_dir).where(~held_out)
    scored = score_toxicity(documents, fit_toxicity_classifier(documents, labels))
    return _threshold_predictions(scored, held_out, TOXICITY_THRESHOLD)


@in_small_batches
def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language and flag ambiguous predictions."""
    documents = tables.read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predicted = predict_languages(
        documents, fit_language_identifier(documents.where(~held_out))
    )
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


@in_small_batches
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log-probability under a trigram model trained on the corpus."""
    scores = score_documents(
        tables.read_documents(spark, data_dir), training=~in_fold(2, 7)
    )
    return scores.withColumn("trained_on", ~F.col("trained_on")).withColumnRenamed(
        "trained_on", "held_out"
    )


def _vocabulary_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_tokenizer(tokenizer_dir: str | None = None) -> "WordBpe":
    """Load the default tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    from hitparade.llm.bpe import WordBpe

    return WordBpe(_vocabulary_path(VOCABULARY_FILE, tokenizer_dir))


def encode_documents(documents: DataFrame, with_decoded: bool = False) -> DataFrame:
    """Apply ``bpe.encode`` with the default tokenizer."""
    from hitparade.llm.bpe import encode

    return encode(documents, load_tokenizer(), with_decoded)


@in_small_batches
def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return checksums of the token ids and decoded text."""
    encoded = encode_documents(
        tables.read_documents(spark, data_dir), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def load_tokenizer_pair(tokenizer_dir: str | None = None) -> "TokenizerPair":
    """Load the two tokenizers used for alignment, resolving paths as in ``load_tokenizer``."""
    from hitparade.llm.tokenizer_pair import TokenizerPair

    return TokenizerPair(
        *(_vocabulary_path(name, tokenizer_dir) for name in ALIGNED_VOCABULARY_FILES)
    )


@in_small_batches
def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers on every document and report the corpus support for its links."""
    from hitparade.llm.alignment import align_tokens, count_id_pairs, with_link_support

    documents = tables.read_documents(spark, data_dir)
    groups = F.col("groups")
    aligned = align_tokens(documents, load_tokenizer_pair(), ["groups", "id_pairs"])
    digest = F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    aligned = store(
        aligned.withColumn("groups_sha256", digest).drop("groups"), "alignments"
    )
    return with_link_support(aligned, count_id_pairs(aligned)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


@in_small_batches
def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vector = quantise(F.col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = tables.read_embeddings(spark, data_dir).select("vec_id", vector)
    queries = vectors.where(F.col("vec_id") % QUERY_STRIDE == 0)
    return top_inner_products(queries, vectors, N_NEIGHBOURS)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score
FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY row_number() OVER best <= 20
"""


@in_small_batches
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 400 bytes and report the removed spans and remaining text.

    A shared passage of over 50 words can fall below that threshold and is then retained, so all
    repeats of at least ``PASSAGE_BYTES`` are also reported in ``passage_spans`` and
    ``n_passage_bytes``.
    """
    documents = tables.read_documents(spark, data_dir).select("doc_id", "text")
    passages = find_repeats(documents, PASSAGE_BYTES)
    repeats = find_repeats(documents, within=passages)
    spans = passages.toDF("doc_id", "passages").join(repeats, "doc_id", "left")
    return remove_spans(documents, store(spans, "passages")).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        spanned_bytes(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        spanned_bytes(F.col("passages")).alias("n_passage_bytes"),
        F.coalesce("passages", F.array()).alias("passage_spans"),
        "removed_spans",
        "kept_text",
    )


@in_small_batches
def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, ignoring boilerplate such as menus and banners."""
    documents = tables.read_documents(spark, data_dir)
    return find_duplicate_groups(documents, SpotSigs(learn_anchors(documents)))


@in_small_batches
def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity of their word shingles."""
    return near_duplicate_groups(tables.read_documents(spark, data_dir))


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM words
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = least(n, 5)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 75 * (x.n + y.n - common.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY 1, 2
"""


def plan_source_mix(documents: DataFrame) -> DataFrame:
    """Plan the default mix, cycling through source weights and sampling prose-like text first."""
    weights = cyclic_weights(documents, SOURCE_WEIGHTS)
    return plan_mix(documents, weights, quality=prose_weight(F.col("text")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often to sample each document so each source meets its training mix share."""
    return plan_source_mix(tables.read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its longest matching URL rule; unmatched pages are allowed."""
    pages = tables.read_pages(spark, data_dir).select("page_id", "url")
    return judge_urls(pages, create_rules_df(spark, URL_RULES)).drop("url")


URL_VERDICTS_SQL = f"""
WITH parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(verdict, domain, start) AS (
    VALUES {", ".join(map(str, URL_RULES))}
)
SELECT page_id, host, path, domain || start AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def audit_heuristics(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the length, repetition, uppercase, symbol and duplicate filters (A to E) by source.

    A document counts as good or toxic if any of its rows in ``labels`` has that label.
    """
    failures = {
        "A": F.col("n_words") < 200,
        "B": 100 * F.col("n_distinct_words") < 50 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 2 * F.col("n_chars"),
        "D": F.col("has_symbol"),
        "E": F.col("is_copy"),
    }
    is_good, is_toxic = (F.bool_or(F.col(name) == 1) for name in ("quality", "toxic"))
    flags = labels.groupBy("doc_id").agg(is_good.alias("good"), is_toxic.alias("toxic"))
    metrics = compute_text_metrics(documents, {"part": F.col("source")}).join(
        flags, "doc_id", "left"
    )
    losses = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return audit_filters(metrics, failures, F.col("part"), losses)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the five heuristic filters remove from each source, for all 120 orderings."""
    return audit_heuristics(
        tables.read_documents(spark, data_dir), tables.read_labels(spark, data_dir)
    )


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS _(letter)
          WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INTEGER AS step, filter_order[step] AS letter,
           string_split(left(filter_order, step - 1), '') AS earlier
    FROM orders, range(1, 6) AS _(step) WHERE length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, list_where(['A', 'B', 'C', 'D', 'E'], [
               len(words) < 200,
               100 * list_unique(words) < 50 * len(words),
               100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body),
               regexp_matches(body, '[#$%&*|]'),
               doc_id > min(doc_id) OVER (PARTITION BY body)]) AS fails
    FROM texts LEFT JOIN labels USING (doc_id)
), fates AS (
    SELECT *, list_has_any(fails, earlier) AS is_gone, list_contains(fails, letter) AS is_failing,
           is_failing AND NOT is_gone AS goes
    FROM judged, steps
)
SELECT part, filter_order, step, count(*) FILTER (NOT is_gone AND NOT is_failing) AS kept,
       count(*) FILTER (goes) AS removed, count(*) FILTER (is_failing AND is_gone) AS redundant,
       count(*) FILTER (fails = [letter]) AS unique_fails,
       count(*) FILTER (goes AND quality = 1) AS good_lost,
       count(*) FILTER (goes AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS "filter"
FROM fates GROUP BY part, filter_order, step, letter
"""
