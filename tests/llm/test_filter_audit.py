"""Test the filter audit against a reference that applies the filters in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from hitparade.llm import jobs
from hitparade.llm.filter_audit import audit_filters
from tests.llm.support import TEXT_SCHEMA, run_sql
from tests.support import assert_same_table, bag, data_dir

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def reference_audit(rows, filter_names, separator=""):
    """Yield the expected audit for rows of (group, failed filter names, *flags to count when dropped)."""
    for group in {row[0] for row in rows}:
        group_rows, steps, shapley = (
            [row[1:] for row in rows if row[0] == group],
            [],
            Counter(),
        )
        for order in permutations(filter_names):
            remaining, already_dropped = group_rows, []
            for step, name in enumerate(order, 1):
                dropped = [row for row in remaining if name in row[0]]
                remaining = [row for row in remaining if name not in row[0]]
                n_redundant = sum(name in row[0] for row in already_dropped)
                n_unique = sum(row[0] == {name} for row in group_rows)
                losses = [
                    sum(row[flag] for row in dropped)
                    for flag in range(1, len(group_rows[0]))
                ]
                metrics = len(remaining), len(dropped), n_redundant, n_unique, *losses
                steps.append((name, (group, separator.join(order), step, *metrics)))
                already_dropped += dropped
                shapley[name] += len(dropped)
        yield from ((*row, shapley[name], name) for name, row in steps)


def reference_heuristics(documents, labels):
    texts = [(row.doc_id, row.text or "") for row in documents]
    for row, (doc_id, text) in zip(documents, texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failures = {
            "A": len(words) < 200,
            "B": 2 * len(set(words)) < len(words),
            "C": 50 * len(re.findall("[A-Z]", text)) > len(text),
            "D": not set(text).isdisjoint("#$%&*|"),
            "E": any(
                None not in (doc_id, other_id)
                and other_id < doc_id
                and other_text == text
                for other_id, other_text in texts
            ),
        }
        doc_labels = [
            label for label in labels if label[0] == doc_id and doc_id is not None
        ]
        flags = (any(label[index] == 1 for label in doc_labels) for index in (1, 2))
        yield row.source or "", {name for name in failures if failures[name]}, *flags


@pytest.mark.parametrize("names", [["only"], ["short", "rude", "copy"]])
def test_custom_filters_match_reference_across_many_groups(table, names):
    rng = random.Random(1)
    flags = [[rng.choice([True, False, None]) for _ in range(4)] for _ in range(20_000)]
    rows = [(rng.choice([-1, n]), *row) for n, row in enumerate(flags)]
    flags_df = table(
        "part int, a boolean, b boolean, c boolean, number boolean", rows
    ).coalesce(1)
    failures = dict(zip(names, map(F.col, "abc")))
    report_df = audit_filters(
        flags_df, failures, F.col("part"), {"a.loss": F.col("number")}, " > "
    )
    reference_rows = [
        (str(r[0]), {n for n, failed in zip(names, r[1:]) if failed}, bool(r[4]))
        for r in rows
    ]
    assert bag(zip(*report_df.toArrow().to_pydict().values())) == bag(
        reference_audit(reference_rows, names, " > ")
    )


def test_filter_boundary_cases_match_reference(table):
    words = [f"w{n}" for n in range(200)]
    texts = [
        " ".join(words),
        "\x0b".join(words[1:]),
        "\xa0".join(words),
        "a" * 49 + "Z",
    ]
    texts += [
        "🙂" * 48 + "Z",
        "ÉÉ",
        " ".join(words[:100] * 2),
        " ".join([*words[:100] * 2, "w0"]),
    ]
    texts += ["a A a A", *"#$%&*|+", None, "", *texts[:2] * 3]
    rows = [(-n, text, [None, "", "web"][n % 3]) for n, text in enumerate(texts)]
    labels = [(-n, n % 2, n // 2 % 2) for n in range(20)]
    documents = table(f"{TEXT_SCHEMA}, source string", rows)
    expected = reference_audit(
        list(reference_heuristics(documents.collect(), labels)), "ABCDE"
    )
    assert bag(jobs.audit_heuristics(documents, table(LABEL_SCHEMA, labels))) == bag(
        expected
    )


def test_handles_edge_case_rows(table, odd_documents):
    labels = [
        (3, 1, None),
        (3, 0, 1),
        (4, None, None),
        (None, 1, 1),
        (99, 1, 1),
        (5, 1, 0),
    ] * 2
    expected = reference_audit(
        list(reference_heuristics(odd_documents.collect(), labels)), "ABCDE"
    )
    assert bag(
        jobs.audit_heuristics(odd_documents, table(LABEL_SCHEMA, labels))
    ) == bag(expected)


def test_handles_empty_input(table, no_documents):
    assert jobs.audit_heuristics(no_documents, table(LABEL_SCHEMA)).collect() == []


def test_rejects_too_many_filters_and_conflicting_column_names(spark):
    always_true = F.lit(True)
    with pytest.raises(ValueError, match="filters"):
        audit_filters(
            spark.range(1), dict.fromkeys("ABCDEFGH", always_true), always_true
        )
    with pytest.raises(ValueError, match="kept"):
        audit_filters(
            spark.range(1), {"A": always_true}, always_true, {"kept": always_true}
        )


def test_job_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    expected = run_sql(input_dir, jobs.FILTER_INTERACTIONS_SQL)
    assert_same_table(jobs.filter_interactions(spark, input_dir).toArrow(), expected)
