"""Edge-case document fixtures that every operator must handle."""

import pytest

from tests.llm.support import EDGE_CASE_TEXTS

# Names that collide with the operators' output or intermediate columns.
_CONFLICTING_COLUMNS = (
    "score row result nth size key count spans cut shard label fingerprint lang_pred copies a.b"
).split()

_DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    + ", ".join(f"`{name}` string" for name in _CONFLICTING_COLUMNS)
)


@pytest.fixture(scope="session")
def odd_documents(table):
    """Return the edge-case texts (ids from 0), a duplicate row, a duplicate id and a null id."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "word"),
        (4, "A lesser text"),
        (None, "nobody's text"),
    ]
    extra_values = ["extra"] * len(_CONFLICTING_COLUMNS)
    return table(
        _DOCUMENT_SCHEMA, [(*row, None, None, None, *extra_values) for row in rows]
    )


@pytest.fixture(scope="session")
def no_documents(table):
    """Return an empty DataFrame with the same schema as ``odd_documents``."""
    return table(_DOCUMENT_SCHEMA)
