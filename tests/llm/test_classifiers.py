"""Held-out accuracy and unit tests for the quality, toxicity and language classifiers."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hitparade.llm import jobs, language, tables
from hitparade.llm.corpus import training_sample
from hitparade.llm.kernels import positive_unlabelled
from hitparade.llm.quality import fit_quality_classifier, score_quality
from hitparade.llm.toxicity import fit_toxicity_classifier, score_toxicity
from tests.llm.support import (
    TEXT_SCHEMA,
    collect_by_doc_id,
    generate_text,
    read_shared_column,
)
from tests.support import bag, data_dir, get_physical_plan

FOLDS = {
    jobs.quality_scores: (0, 5),
    jobs.toxicity_scores: (1, 3),
    jobs.language_predictions: (2, 4),
}


def count_held_out_outcomes(spark, job, scale, true_labels, prediction_col):
    rows, (fold, n_folds) = collect_by_doc_id(job(spark, data_dir(scale))), FOLDS[job]
    assert rows.keys() == read_shared_column("documents", "lang", scale).keys()
    for doc_id, row in rows.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % n_folds == fold)
        assert 0 <= row.score <= 1
    return Counter(
        (true_labels[doc_id], rows[doc_id][prediction_col])
        for doc_id in true_labels
        if rows[doc_id].held_out
    )


def test_quality_on_held_out_documents(spark):
    true_labels = read_shared_column("labels", "quality", "sf0.1")
    confusion = count_held_out_outcomes(
        spark, jobs.quality_scores, "sf0.1", true_labels, "predicted"
    )
    assert (
        confusion[1, 1] > 99 * confusion[1, 0]
        and confusion[0, 0] > 19 * confusion[0, 1]
    )


def test_toxicity_on_held_out_documents(spark):
    true_labels = read_shared_column("labels", "toxic", "sf0.1")
    confusion = count_held_out_outcomes(
        spark, jobs.toxicity_scores, "sf0.1", true_labels, "predicted"
    )
    assert (
        confusion[1, 1] > 9 * confusion[1, 0] and confusion[1, 1] > 9 * confusion[0, 1]
    )


def test_language_on_held_out_documents(spark):
    true_labels = read_shared_column("documents", "lang")
    confusion = count_held_out_outcomes(
        spark, jobs.language_predictions, "sf0.01", true_labels, "lang_pred"
    )
    assert (
        sum(n for (a, b), n in confusion.items() if a == b) > 0.98 * confusion.total()
    )


@pytest.mark.parametrize("job", FOLDS)
def test_held_out_labels_and_source_do_not_leak_into_predictions(spark, tmp_path, job):
    input_dir = data_dir("sf0.001")
    is_held_out = jobs.in_fold(*FOLDS[job])
    flipped_labels = {
        n: F.when(is_held_out, 1 - F.col(n)).otherwise(F.col(n))
        for n in ("quality", "toxic")
    }
    masked_columns = {
        "lang": F.when(is_held_out, "xx").otherwise(F.col("lang")),
        "source": F.lit("other"),
    }
    tables.read_labels(spark, input_dir).withColumns(flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents = tables.read_documents(spark, input_dir).withColumns(masked_columns)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert bag(job(spark, str(tmp_path))) == bag(job(spark, input_dir))


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    documents = spark.range(5000).selectExpr(
        "id AS doc_id", "'w' AS text", "id < 300 AS label"
    )
    sample_df = training_sample(documents, documents, 100)
    assert bag(sample_df.select("label")) == {(True,): 50, (False,): 50}
    duplicated_df = documents.union(documents).repartition(5)
    assert bag(training_sample(duplicated_df, duplicated_df, 100)) == bag(sample_df)


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_positive_unlabelled_fit_recovers_prior_and_decision_boundary(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4000) < prior
    unlabelled = rng.normal(0, 0.1, (4000, 6)) + 0.3 * ~is_positive[:, None]
    positives = rng.normal(0, 0.1, (1000, 6))
    model, estimated_prior = positive_unlabelled.fit(
        positives, lambda compute_terms: compute_terms(unlabelled)
    )
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    assert ((unlabelled @ model[:-1] + model[-1] > 0) == is_positive).mean() > 0.97


def test_clean_corpus_passes_quality_threshold(table):
    rng = random.Random(1)
    documents = table(
        TEXT_SCHEMA,
        [(doc_id, generate_text(rng, rng.randint(3, 300))) for doc_id in range(600)],
    )
    scored_df = score_quality(
        documents, fit_quality_classifier(documents, documents.limit(200))
    )
    assert scored_df.where(F.col("score") < jobs.QUALITY_THRESHOLD).count() <= 6
    assert "Exchange" not in get_physical_plan(scored_df)


@pytest.fixture(scope="module")
def insult_classifier(table):
    # "grobnik" is an insult made up for the test.
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            generate_text(rng, 50) + f" grobnik{rng.choice('aeo')}" * (doc_id < 60),
            int(doc_id < 60),
        )
        for doc_id in range(300)
    ]
    labelled_df = table(f"{TEXT_SCHEMA}, toxic int", rows)
    return fit_toxicity_classifier(labelled_df, labelled_df)


def test_toxicity_generalizes_to_unseen_variants_and_is_length_invariant(
    table, insult_classifier
):
    text = generate_text(random.Random(3), 40)
    suffixes = ["GROBNIKA! ", "grobniks", "quixotic", ""]
    texts = [f"{text} {suffixes[0]}" * 50, *(f"{text} {suffix}" for suffix in suffixes)]
    documents = insult_classifier.models.with_margins(
        table(TEXT_SCHEMA, enumerate(texts))
    )
    repeated, known, unseen, *nontoxic = sorted(
        score_toxicity(documents, insult_classifier).collect()
    )
    assert known.score > jobs.TOXICITY_THRESHOLD and unseen.score > 5 * max(
        row.score for row in nontoxic
    )
    assert repeated.margins == pytest.approx(known.margins, rel=0.1)


@pytest.mark.parametrize("n_languages", [2, 4, 6, 7, 60])
def test_codewords_meet_min_hamming_distance_and_correct_bit_errors(n_languages):
    codewords = language.generate_codewords(n_languages)
    min_distance = min((a != b).sum() for a, b in combinations(codewords, 2))
    assert min_distance >= codewords.shape[1] / 4
    noisy_margins = 3.0 * codewords
    noisy_margins[:, : (min_distance - 1) // 2] *= -1
    identifier = language.LanguageIdentifier(
        [], codewords, None, np.ones(codewords.shape), None
    )
    assert identifier.decode(noisy_margins).argmax(axis=1).tolist() == list(
        range(n_languages)
    )


def test_identifies_many_languages_and_flags_unknown_language_as_ambiguous(table):
    rng = random.Random(4)
    syllables = [a + b for a in "bdgklmnprst" for b in "aeiou"]
    syllables_by_lang = {f"l{n}": rng.sample(syllables, 8) for n in range(9)}
    rows = [
        (n, generate_text(rng, 60, syllables_by_lang[f"l{n % 9}"]), f"l{n % 9}")
        for n in range(360)
    ]
    documents = table(
        f"{TEXT_SCHEMA}, lang string", [*rows, (-1, "これは別の言語です", None)]
    )
    identifier = language.fit_language_identifier(documents.where("doc_id < 270"))
    predictions = collect_by_doc_id(language.predict_languages(documents, identifier))
    assert predictions.pop(-1).ambiguous
    assert all(
        row.lang_pred == row.lang and not row.ambiguous for row in predictions.values()
    )


@pytest.fixture(scope="module")
def identifier_and_unseen_texts():
    texts, languages = (
        [*read_shared_column("documents", name).values()] for name in ("text", "lang")
    )
    identifier = language.fit_codes(
        language.extract_features(pa.array(texts[:700])), languages[:700]
    )
    return identifier, list(zip(texts[700:], languages[700:]))


def test_flags_unknown_scripts_and_mixed_language_texts_as_ambiguous(
    identifier_and_unseen_texts,
):
    identifier, unseen = identifier_and_unseen_texts

    def compute_ambiguous_rate(texts):
        return np.mean(identifier.verdicts(pa.array(texts)).field("ambiguous"))

    mixed_texts = [
        f"{a[: len(b)]} {b[: len(a)]}"
        for (a, a_lang), (b, b_lang) in pairwise(unseen)
        if a_lang != b_lang
    ]
    assert (
        compute_ambiguous_rate(
            ["Это предложение написано по-русски.", "Μια άλλη πρόταση. " * 9]
        )
        == 1
    )
    assert compute_ambiguous_rate(mixed_texts) > 0.9
    assert compute_ambiguous_rate([text for text, _ in unseen]) < 0.04


def test_overfitted_bit_classifiers_get_low_weights():
    rng = random.Random(5)
    shared_syllables = "ba de ki lo mu na".split()
    syllables_by_lang = {
        "other": "pe ri so tu wa ze".split(),
        "twin": shared_syllables,
        "twin too": shared_syllables,
    }
    labels = sorted(list(syllables_by_lang) * 60)
    texts = pa.array(
        generate_text(rng, 80, syllables_by_lang[label]) for label in labels
    )
    identifier = language.fit_codes(language.extract_features(texts), labels)
    differing_bits = identifier.code[1] != identifier.code[2]
    weights = identifier.bit_weights[1]
    assert weights[differing_bits].max() < weights[~differing_bits].min() / 5


def test_decoding_matches_sum_of_per_bit_losses(identifier_and_unseen_texts):
    identifier, unseen = identifier_and_unseen_texts
    texts = pa.array([text[: 5 + n] for n, (text, _) in enumerate(unseen[:60])])
    all_margins = language.extract_features(texts) @ identifier.classifiers
    for margins, prediction in zip(all_margins, identifier.verdicts(texts).to_pylist()):
        losses = [
            sum(
                w * math.log1p(math.exp(-bit * m))
                for bit, w, m in zip(codeword, weights, margins)
            )
            for codeword, weights in zip(identifier.code, identifier.bit_weights)
        ]
        best = losses.index(min(losses))
        weights = identifier.bit_weights[best] / sum(identifier.bit_weights[best])
        support = margins * identifier.code[best] / identifier.usual_margins[best]
        support_scale = max(sum(w * s for w, s in zip(weights, support)), 0.4)
        agreement = sum(
            w * min(max(s / support_scale, 0), 1) for w, s in zip(weights, support)
        )
        probability = math.exp(-losses[best]) / sum(math.exp(-loss) for loss in losses)
        assert prediction["lang_pred"] == identifier.languages[best]
        assert prediction["score"] == pytest.approx(probability * agreement)


def run_all_classifiers(documents, labelled_df):
    quality_df = score_quality(
        documents, fit_quality_classifier(documents, labelled_df)
    )
    toxicity_df = score_toxicity(
        documents, fit_toxicity_classifier(documents, labelled_df)
    )
    language_df = language.predict_languages(
        documents, language.fit_language_identifier(labelled_df)
    )
    return quality_df.collect(), toxicity_df.collect(), language_df.collect()


@pytest.mark.parametrize("n_classes", [0, 1, 2])
def test_handles_edge_case_rows(odd_documents, n_classes):
    label = F.try_mod("doc_id", F.lit(n_classes))
    labelled_df = odd_documents.withColumns({"toxic": label, "lang": label}).where(
        label.isNotNull()
    )
    quality_rows, toxicity_rows, language_rows = run_all_classifiers(
        odd_documents, labelled_df
    )
    for rows in (quality_rows, toxicity_rows, language_rows):
        assert bag(row[:2] for row in rows) == bag(
            odd_documents.select("doc_id", "text")
        )
        assert all(0 <= row.score <= 1 and row.row == "extra" for row in rows)
        assert all(row.score == 0 for row in rows if not (row.text or "").strip())
    for row in language_rows:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred != language.UNDETERMINED) == (
            has_letter and n_classes > 0
        )


def test_handles_empty_input(no_documents):
    assert run_all_classifiers(
        no_documents, no_documents.withColumn("toxic", F.lit(1))
    ) == ([], [], [])
