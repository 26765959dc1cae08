"""Byte-pair encoding and decoding using a ``tokenizers`` vocabulary file.

The vocabulary must use an end-of-word suffix: text is NFC-normalised, lower-cased and split into
words by a pattern that drops whitespace, and the last byte of each word gets the suffix. Each
distinct word is encoded only once per chunk of the corpus (``kernels.merges``).
"""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.kernels.merges import Merges
from hitparade.llm.kernels.ragged import Ragged
from hitparade.llm.kernels.words import byte_alphabet
from hitparade.llm.tasks import CHUNK_BYTES, split_batches, make_text_udf, sanitize_text

# Token ids are stored contiguously in this dtype, the layout that training loaders memory-map.
ID_TYPE = "<u4"

# Deduplicating words over a larger batch of text leaves fewer words to encode.
_SHARED_BYTES = 2**23
_WORD_BATCH_SIZE = 10_000

# Normalizer and pre-tokenizer settings required of a supported vocabulary file.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Below U+0300 there are no combining marks, and all Unicode versions agree on letters and case.
_NON_LATIN_PATTERN = r"[^\x00-\x{2FF}]"


class WordBpe:
    """A BPE tokenizer loaded from ``path``. The file only needs to exist on the driver."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        word_suffix = model.get("end_of_word_suffix")
        splitter = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        if not (
            word_suffix
            and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and splitter.get("pattern") == {"Regex": _WORD_PATTERN}
            and config["decoder"] is None
        ):
            raise ValueError(
                f"{path} is not a lower-case BPE vocabulary with word ends"
            )

        ids = model["vocab"] | {token["content"]: token["id"] for token in added_tokens}
        self._token_texts = pa.array(sorted(ids, key=ids.get))
        merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]])
        self.merges = Merges(len(ids), *merges.T.copy())
        self._inner = np.array([ids[byte] for byte in byte_alphabet()])
        self._final = np.array([ids[byte + word_suffix] for byte in byte_alphabet()])

        # Words never contain whitespace, so a leading space unambiguously marks a special token.
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special_words = pa.array(
            [f" {token}" for token in special_tokens], pa.string()
        )
        self._special_ids = np.array([ids[token] for token in special_tokens], np.int64)
        self._special_pattern = (
            "|".join(map(regex.escape, special_tokens)) or r"[^\s\S]"
        )

    def symbols(self, words: pa.Array) -> Ragged:
        """Convert each word to its byte-level token ids."""
        word_bytes = Ragged.from_arrow(words)
        symbols = self._inner[word_bytes.values]
        symbols[word_bytes.ends - 1] = self._final[
            word_bytes.values[word_bytes.ends - 1]
        ]
        return word_bytes.with_values(symbols)

    def encode_runs(self, runs: pa.Array) -> Ragged:
        """Return the token ids of ``runs``, which are strings without ASCII whitespace."""
        needs_fallback = pc.match_substring_regex(
            runs, f"{_NON_LATIN_PATTERN}|{self._special_pattern}"
        )
        fallback_rows = np.flatnonzero(needs_fallback)
        latin_ids = self._encode_lines(
            _latin_words(pc.if_else(needs_fallback, "", runs))
        )
        return latin_ids.replaced(
            fallback_rows, self._encode_lines(self._any_words(runs.take(fallback_rows)))
        )

    def _any_words(self, runs: pa.Array) -> pa.Array:
        """Split like ``_latin_words``, with special tokens and ``tokenizers`` Unicode tables."""
        normalizers = tokenizers.normalizers
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        pattern = tokenizers.Regex(_WORD_PATTERN)
        splitter = tokenizers.pre_tokenizers.Split(pattern, "removed", invert=True)
        special_token_regex = regex.compile(f"({self._special_pattern})")

        def iter_words() -> Iterator[str]:
            for run in runs.to_pylist():
                for index, part in enumerate(special_token_regex.split(run)):
                    if index % 2:
                        yield f" {part}"
                    else:
                        pre_tokens = splitter.pre_tokenize_str(
                            normalizer.normalize_str(part)
                        )
                        yield from (word for word, _ in pre_tokens)
                yield "\n"

        return pa.array(iter_words(), pa.string())

    def _encode_lines(self, words: pa.Array) -> Ragged:
        """Return one row of token ids for each newline-terminated sequence in ``words``."""
        is_newline = pc.equal(words, "\n")
        line_ends = np.flatnonzero(is_newline)
        dict_encoded = words.filter(pc.invert(is_newline)).dictionary_encode()
        lines = Ragged(
            dict_encoded.indices.to_numpy(),
            np.append(0, line_ends - np.arange(len(line_ends))),
        )
        unique_words = dict_encoded.dictionary
        encoded = [
            self.merges.encode(
                self.symbols(unique_words.slice(start, _WORD_BATCH_SIZE))
            ).to_arrow()
            for start in range(0, len(unique_words), _WORD_BATCH_SIZE)
        ]
        ids = Ragged.from_arrow(pa.chunked_array(encoded, pa.binary()), np.int64)
        special_indices = (
            pc.index_in(unique_words, self._special_words).fill_null(-1).to_numpy()
        )
        special_rows = np.flatnonzero(special_indices >= 0)
        special_ids = Ragged(
            self._special_ids[special_indices[special_rows]],
            np.arange(len(special_rows) + 1),
        )
        ids = ids.replaced(special_rows, special_ids)
        return lines.substituted(ids.with_values(ids.values.astype(ID_TYPE)))

    def decode(self, ids: Ragged) -> pa.Array:
        """Look up each row's ids in the vocabulary and join the token strings with spaces."""
        if ids.values.max(initial=0) >= len(self._token_texts):
            ids = ids.where(ids.values < len(self._token_texts))
        tokens = pa.ListArray.from_arrays(
            ids.offsets, self._token_texts.take(ids.values)
        )
        return pc.binary_join(tokens, " ")


def _latin_words(runs: pa.Array) -> pa.Array:
    """Split ``runs`` into normalised words, emitting a newline after each run."""
    pattern = regex.compile(rf"{_WORD_PATTERN}|\n")
    words = []
    for start in range(0, len(runs), _WORD_BATCH_SIZE):
        lines = pc.binary_join_element_wise(
            runs.slice(start, _WORD_BATCH_SIZE), "", "\n"
        )
        text = Ragged.from_arrow(lines).values.tobytes().decode()
        words.append(pa.array(pattern.findall(text.lower())))
    return pa.chunked_array(words, pa.string()).combine_chunks()


def encode(
    documents: DataFrame, tokenizer: WordBpe, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each text into ``doc_id``, ``n_tokens`` and ``token_ids`` (binary, ``ID_TYPE``).

    ``with_decoded`` adds the output of ``decode`` in the same pass. No special tokens are inserted,
    but any that appear in a text are mapped to their ids. Each input row yields one output row,
    including duplicates and rows with a null ``doc_id``; other columns are dropped. Null, empty and
    blank texts have no tokens, long texts are not truncated, and empty input gives empty output.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SHARED_BYTES):
            split = pc.ascii_split_whitespace(batch["text"])
            dict_encoded = split.flatten().dictionary_encode()
            runs = Ragged(
                dict_encoded.indices.to_numpy(),
                split.offsets.to_numpy().astype(np.int64),
            )
            encoded_runs = tokenizer.encode_runs(dict_encoded.dictionary)
            offset = 0
            for chunk in split_batches([batch], CHUNK_BYTES):
                ids = runs.take(
                    np.arange(offset, offset := offset + len(chunk))
                ).substituted(encoded_runs)
                columns = {"doc_id": chunk["doc_id"], "n_tokens": ids.lengths}
                columns["token_ids"] = ids.to_arrow()
                if with_decoded:
                    columns["decoded"] = tokenizer.decode(ids)
                yield pa.record_batch(columns)

    schema = (
        "doc_id bigint, n_tokens bigint, token_ids binary"
        + ", decoded string" * with_decoded
    )
    texts = documents.select(F.col("doc_id").cast("bigint"), sanitize_text())
    return texts.toDF("doc_id", "text").mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, replacing it if it already exists.

    Null ``token_ids`` decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    decode_udf = make_text_udf(
        lambda ids: tokenizer.decode(Ragged.from_arrow(ids, ID_TYPE)), "string"
    )
    return encoded.withColumn("decoded", decode_udf("token_ids"))
