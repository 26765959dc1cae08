"""Test rebatching Arrow record batches so that array kernels receive complete groups."""

from itertools import groupby, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hitparade.llm.tasks import rebatch_by_group

_KEY = st.integers(0, 2)
_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "place": pa.int64()})


@settings(deadline=None)
@given(
    st.lists(st.tuples(_KEY, _KEY), max_size=30),
    st.lists(st.integers(0, 30), max_size=12),
)
def test_rebatch_preserves_groups_and_order_across_batch_boundaries(keys, split_points):
    rows = [{"a": a, "b": b, "place": pos} for pos, (a, b) in enumerate(sorted(keys))]
    bounds = pairwise([0, *sorted(split_points), 30])
    batches = [
        pa.RecordBatch.from_pylist(rows[start:end], _SCHEMA) for start, end in bounds
    ]
    actual = [
        batch[start:end].to_pylist()
        for batch, offsets in rebatch_by_group(batches, ["a", "b"])
        for start, end in pairwise(offsets)
    ]
    assert actual == [
        list(group) for _, group in groupby(rows, lambda row: (row["a"], row["b"]))
    ]
