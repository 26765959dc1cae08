"""Measure what each filter in a chain removes, for every possible filter order.

Filters that evaluate documents independently can be summarised by a contingency tensor with one
pass/fail axis per filter. Spark counts its cells once for each part (group of rows) of the corpus.
Every metric for every step of every order is then a contraction of that tensor with one selector
vector per axis, which picks the passing documents, the failing documents, or all of them.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.functions.columns import quote_identifier, require_no_name_conflicts

# The report has one row per step of each order, which is 35,280 rows per part at this limit.
MAX_FILTERS = 7

_PASS, _FAIL, _ALL = range(3)
_SELECTORS = np.array([[1, 0], [0, 1], [1, 1]])

_STEP_SCHEMA = {"part": "string", "filter_order": "string", "step": "int"}
_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")
_BATCH_ROWS = 2**16


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_key: Column,
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``fail_conditions`` maps each filter name to a predicate matching the rows that fail it, and
    ``group_key`` assigns rows to parts. ``filter_order`` is the filter names joined by
    ``separator``. Within each part, these columns count the rows that:

    ``kept``            remain after the step
    ``removed``         are removed by the step
    ``redundant``       fail the step's filter but were already removed
    ``unique_fails``    fail only the step's filter
    each of ``losses``  are removed by the step despite matching that condition
    ``shapley``         the step's filter removes, summed over all orders; divide by the number of
                        orders to get the filter's Shapley value

    The last column is the step's ``filter``. Null conditions count as false, and a null group key
    becomes the empty string. Duplicate rows are all counted, and empty input gives an empty report.
    Each task shuffles at most one count per part and cell, regardless of the part's size.
    """
    names = list(fail_conditions)
    losses = dict(losses or {})
    if not 1 <= len(names) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters, not {len(names)}")
    require_no_name_conflicts(
        [*_STEP_SCHEMA, *_COUNT_COLUMNS, "shapley", "filter"], losses
    )
    steps = _FilterSteps(names, separator)
    loss_names = list(losses)

    def build_report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts_per_batch = max(_BATCH_ROWS // len(steps.filters), 1)
        for batch in batches:
            for start in range(0, len(batch), parts_per_batch):
                yield steps.report(batch.slice(start, parts_per_batch), loss_names)

    columns = (
        _STEP_SCHEMA
        | dict.fromkeys([*_COUNT_COLUMNS, *losses, "shapley"], "bigint")
        | {"filter": "string"}
    )
    schema = ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in columns.items()
    )
    tensors = _contingency_cells(
        df, list(fail_conditions.values()), group_key, list(losses.values())
    )
    return tensors.mapInArrow(build_report, schema)


def _contingency_cells(
    df: DataFrame,
    fail_conditions: list[Column],
    group_key: Column,
    losses: list[Column],
) -> DataFrame:
    """Return the non-empty contingency ``cells`` of each part.

    A cell has a failure bitmask (``number``) and the total and per-loss row ``counts``.
    """
    bitmask = F.lit(0)
    for condition in fail_conditions:
        bitmask = 2 * bitmask + F.when(condition, 1).otherwise(0)
    group_key = F.coalesce(group_key.cast("string"), F.lit(""))
    return (
        df.groupBy(group_key, bitmask)
        .agg(F.array(F.count("*"), *map(F.count_if, losses)))
        .toDF("part", "number", "counts")
        .groupBy("part")
        .agg(F.collect_list(F.struct("number", "counts")).alias("cells"))
    )


def contract(tensors: np.ndarray, selector_ids: np.ndarray) -> np.ndarray:
    """Sum the cells selected by each row of ``selector_ids`` on the last axes of ``tensors``."""
    n_axes = selector_ids.shape[1]
    operands = [tensors, [..., *range(n_axes)]]
    for axis in range(n_axes):
        operands += [_SELECTORS[selector_ids[:, axis]], [n_axes, axis]]
    return np.einsum(*operands, [..., n_axes], optimize="greedy")


class _FilterSteps:
    """Every step of every filter permutation, with the index of the filter it applies."""

    def __init__(self, names: Sequence[str], separator: str) -> None:
        n_filters = len(names)
        orders = np.array(list(permutations(range(len(names)))))
        self.filters = orders.ravel()
        steps = np.tile(np.arange(n_filters, dtype=np.int32), len(orders))
        positions = np.repeat(np.argsort(orders), n_filters, axis=0)
        self._is_own = positions == steps[:, None]
        self._is_earlier = positions < steps[:, None]
        order_labels = [
            separator.join(order) for order in permutations(names) for _ in names
        ]
        filter_labels = [names[index] for index in self.filters]
        self._labels = pa.record_batch(
            [order_labels, steps + 1, filter_labels], ["order", "step", "filter"]
        )

    def _choices(self, earlier: int, current: int, later: int) -> np.ndarray:
        return np.select([self._is_earlier, self._is_own], [earlier, current], later)

    def report(
        self, parts: pa.RecordBatch, loss_names: Sequence[str]
    ) -> pa.RecordBatch:
        cells = parts["cells"].flatten()
        n_filters = self._is_own.shape[1]
        part_indices = np.repeat(np.arange(len(parts)), parts["cells"].value_lengths())
        tensors = np.zeros((1 + len(loss_names), len(parts), 2**n_filters), np.int64)
        counts = cells.field("counts").flatten().to_numpy().reshape(len(cells), -1)
        tensors[:, part_indices, cells.field("number")] = counts.T
        tensors = tensors.reshape(*tensors.shape[:2], *[2] * n_filters)

        removed, *loss_counts = contract(tensors, self._choices(_PASS, _FAIL, _ALL))
        metrics = {
            "kept": contract(tensors[0], self._choices(_PASS, _PASS, _ALL)),
            "removed": removed,
            "redundant": contract(tensors[0], self._choices(_ALL, _FAIL, _ALL))
            - removed,
            "unique_fails": contract(tensors[0], self._choices(_PASS, _FAIL, _PASS)),
            **dict(zip(loss_names, loss_counts)),
            "shapley": np.einsum("ps,sf->pf", removed, self._is_own)[:, self.filters],
        }
        part_indices, step_indices = np.divmod(
            np.arange(removed.size), len(self.filters)
        )
        order, step, filter_name = self._labels.take(step_indices).columns
        columns = [
            parts["part"].take(part_indices),
            order,
            step,
            *map(np.ravel, metrics.values()),
            filter_name,
        ]
        return pa.record_batch(columns, [*_STEP_SCHEMA, *metrics, "filter"])
