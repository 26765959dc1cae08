"""Synthetic corpus generators and reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Mapping
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import data_dir

TEXT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "Two WORDS",
    "two words",
    "12 34 ?!",
    "nul\x00byte and no break",
    "ÄÖÜ ΣΟΦΟΣ 漢字かな 🙂👍🏽 é",
    "x" * 5000,
    " ".join(f"w{n % 977}x{n % 13}" for n in range(120_000)),
]

_SYLLABLES = "ba de ki lo mu na pe ri so tu wa ze".split()


def generate_text(
    rng: random.Random, n_words: int, syllables: list[str] = _SYLLABLES
) -> str:
    """Generate text from synthetic words mixed with about 25% English stop words."""
    return " ".join(
        (
            rng.choice(["the", "of", "and", "a"])
            if rng.random() < 0.25
            else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        )
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new words."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"new{rng.randrange(10**6)}"
    return " ".join(tokens)


def words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace into UTF-8 encoded words, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row for row in rows}


def read_shared_column(table_name: str, column: str, scale: str = "sf0.01") -> dict:
    """Read one column of a shared test table into a dict keyed by ``doc_id``."""
    arrow_table = pq.read_table(f"{data_dir(scale)}/{table_name}.parquet")
    return dict(zip(arrow_table["doc_id"].to_pylist(), arrow_table[column].to_pylist()))


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the corpus tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels", "pages"):
            connection.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{input_dir}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def reference_similar_pairs(
    sets: Mapping[int, set], threshold: str = "0.75"
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of every pair of sets that meets ``threshold``."""
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
        if not sets[a].isdisjoint(sets[b])
        and len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b])
    }


def reference_connected_components(
    sets: Mapping[int, set], threshold: str = "0.75"
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component of the similarity graph."""
    labels = {key: key for key in sets}
    edges = reference_similar_pairs(sets, threshold)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_repeated_spans(
    texts: Mapping[int, str | None], length: int
) -> dict[int, list[tuple]]:
    """Return each text's maximal byte spans covered by repeated substrings of ``length`` bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        d[i : i + length] for d in encoded.values() for i in range(len(d) - length + 1)
    )
    spans = {doc_id: [] for doc_id in texts}
    for doc_id, text in encoded.items():
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                extends_span = spans[doc_id] and spans[doc_id][-1][1] >= i
                spans[doc_id].append(
                    (spans[doc_id].pop()[0] if extends_span else i, i + length)
                )
    return spans


def strip_spans(text: str | None, spans: list[tuple]) -> bytes:
    """Return the UTF-8 bytes of ``text`` with the given spans removed."""
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)
