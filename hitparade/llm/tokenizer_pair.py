"""Encode texts with two tokenizers at once: a byte-level BPE (A) and a SentencePiece model (B).

Neither produces tokens that span a word and a following single space. Texts are therefore split at
those boundaries, and each task encodes each distinct word only once.
"""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hitparade.llm.kernels.ragged import Ragged, lengths_to_offsets
from hitparade.llm.kernels.words import SPACE, byte_alphabet
from hitparade.llm.tasks import CHUNK_BYTES, split_batches

ID_BITS = 22

_SPACE_MARK = "\u2581"

# UTF-8 lead bytes of non-ASCII whitespace characters.
_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_MAY_BEGIN_SPACE = np.array(
    [byte <= SPACE or byte in _SPACE_LEADS for byte in range(256)]
)

_SHARED_BYTES = 2**23
_REMEMBERED_BYTES = 2**24
_WORDS_AT_ONCE = 5000
_WORDS_PER_RUN = 50

# More words than a typical chunk has, so usually only very long texts need multiple segments.
STRETCH_WORDS = 2**17


@dataclass(frozen=True)
class Tokens:
    """The token ids of each text and the byte length of each token."""

    ids: Ragged
    n_bytes: np.ndarray


class TokenizerPair:
    """Two tokenizers loaded from files that only need to exist on the submitting machine.

    B adds a prefix space to each text, so A is given one too. Special tokens are neither added nor
    recognised. A text has no tokens if it is empty or does not round-trip exactly through A and B.
    """

    def __init__(
        self,
        byte_bpe_path: str,
        sentencepiece_path: str,
        segment_words: int = STRETCH_WORDS,
    ) -> None:
        self._stretch_words = segment_words
        self._a_file = Path(byte_bpe_path).read_text(encoding="utf-8")
        self._b_file = Path(sentencepiece_path).read_bytes()
        vocabs = _byte_level_token_bytes(self._a_file), _sentencepiece_token_bytes(
            self._b_file
        )
        if max(map(len, vocabs)) > 2**ID_BITS:
            raise ValueError(f"a vocabulary may have up to {2**ID_BITS} tokens")
        self.spellings = [
            Ragged.from_arrow(pa.array(tokens, pa.binary())) for tokens in vocabs
        ]

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Iterator[list[Tokens]]]]:
        """Yield each chunk with its A and B tokens. ``text`` must be valid and non-null.

        Tokens come in segments of bounded size, which must be consumed before the next chunk. A
        segment has one row per text in its chunk and ends on a token boundary of both tokenizers.
        """
        cache = _WordTokenCache(self._a_file, self._b_file, self.spellings)
        for batch in split_batches(batches, _SHARED_BYTES):
            words, offset = cache.numbered(batch["text"]), 0
            for chunk in split_batches([batch], CHUNK_BYTES):
                chunk_words = cache.exactly_spelled(
                    words.slice(offset, offset + len(chunk))
                )
                yield chunk, map(
                    cache.tokens, chunk_words.stretches(self._stretch_words)
                )
                offset += len(chunk)


def _byte_level_token_bytes(tokenizer_json: str) -> list[bytes]:
    config = json.loads(tokenizer_json)
    pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
    settings = [
        pre_tokenizer.get(name) for name in ("type", "use_regex", "add_prefix_space")
    ]
    has_only_specials = all(token["special"] for token in config["added_tokens"])
    if (
        settings != ["ByteLevel", True, False]
        or config["normalizer"]
        or not has_only_specials
    ):
        raise ValueError("tokenizer A must be a plain byte-level BPE")
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(byte_alphabet())
    }
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    return [
        id_to_token.get(token_id, "")
        .translate(char_to_byte)
        .encode("latin-1", "replace")
        for token_id in range(max(id_to_token) + 1)
    ]


def _sentencepiece_token_bytes(model_proto: bytes) -> list[bytes]:
    model = SentencePieceProcessor(model_proto=model_proto)
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(i)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    ]
    if any(b" " in token.lstrip(b" ") for token in token_bytes):
        raise ValueError("no piece of tokenizer B may run from a word into a space")
    return token_bytes


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over all offsets, including the end, marking single spaces between words."""
    is_space = data == SPACE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = ~is_space[:-2] & is_space[1:-1] & ~_MAY_BEGIN_SPACE[data[2:]]
    return is_boundary


def _to_ragged(rows: list[list[int]]) -> Ragged:
    list_array = pa.array(rows, pa.large_list(pa.int32()))
    return Ragged(list_array.values.to_numpy(), list_array.offsets.to_numpy())


def _split_into_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix non-empty texts with a space, and return all words and each text's word offset."""
    prefixed = pc.if_else(
        pc.equal(column, ""), "", pc.binary_join_element_wise("", column, " ")
    )
    texts = Ragged.from_arrow(prefixed)
    is_boundary = _word_boundary_mask(texts.values)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(texts.values, boundaries).to_arrow(), np.searchsorted(
        boundaries, texts.offsets
    )


class _WordTokenCache:
    """Per-task cache of recent words and their tokens. Words that do not round-trip have none."""

    def __init__(self, tokenizer_json: str, proto: bytes, vocabs: list[Ragged]) -> None:
        # Each task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(tokenizer_json)
        self._b = SentencePieceProcessor(model_proto=proto)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._spellings = vocabs
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = [Ragged.from_arrow(self._words, np.int32)] * 2

    def numbered(self, column: pa.Array) -> Ragged:
        """Convert each text to word ids, which are valid until the next call."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        (words, offsets), n_cached = _split_into_words(column), len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words, batches = encoded.dictionary, [
            [ids.to_arrow() for ids in self._ids]
        ]
        for start in range(n_cached, len(self._words), _WORDS_AT_ONCE):
            batches.append(self._encoded(self._words.slice(start, _WORDS_AT_ONCE)))
        self._ids = [
            Ragged.from_arrow(pa.chunked_array(arrs), np.int32)
            for arrs in zip(*batches)
        ]
        return Ragged(encoded.indices.to_numpy()[n_cached:], offsets)

    def _by_a(self, texts: Ragged) -> Ragged:
        strings = texts.to_arrow().cast(pa.string()).to_pylist()
        encodings = self._a.encode_batch_fast(strings, add_special_tokens=False)
        return _to_ragged([encoding.ids for encoding in encodings])

    def _words_by_a(self, words: Ragged) -> Ragged:
        """Encode words with A in runs joined only at word boundaries, as its per-text cost is high.

        Tokens are mapped back to words by byte length. If the vocabulary is missing some of the
        bytes, fall back to encoding each word separately.
        """
        is_run_start = ~_word_boundary_mask(words.values)[words.offsets]
        is_run_start[::_WORDS_PER_RUN] = True
        ids = self._by_a(Ragged(words.values, words.offsets[is_run_start])).values
        token_offsets = lengths_to_offsets(self._spellings[0].lengths[ids])
        if not np.array_equal(self._spellings[0].take(ids).values, words.values):
            return self._by_a(words)
        return Ragged(ids, np.searchsorted(token_offsets, words.offsets))

    def _encoded(self, words: pa.Array) -> list[pa.Array]:
        texts = words.cast(pa.string()).to_pylist()
        encodings = []
        a_ids = self._words_by_a(Ragged.from_arrow(words))
        b_ids = _to_ragged(self._b.encode([text[1:] for text in texts], num_threads=1))
        for ids, vocab in zip((a_ids, b_ids), self._spellings):
            is_lossless = np.array(pc.equal(ids.substituted(vocab).to_arrow(), words))
            encodings.append(ids.where(ids.each(is_lossless)).to_arrow())
        return encodings

    def exactly_spelled(self, words: Ragged) -> Ragged:
        """Return each text's word ids, or an empty row if any of its words fails to round-trip."""
        missing_tokens = np.any([ids.lengths == 0 for ids in self._ids], axis=0)
        is_lossless = np.ones(len(words), bool)
        is_lossless[words.row_at(np.flatnonzero(missing_tokens[words.values]))] = False
        return Ragged(
            words.values[words.each(is_lossless)],
            lengths_to_offsets(words.lengths * is_lossless),
        )

    def tokens(self, words: Ragged) -> list[Tokens]:
        """Look up the A and B tokens for the given word ids."""
        encodings = [words.substituted(ids) for ids in self._ids]
        return [
            Tokens(ids, vocab.lengths[ids.values])
            for ids, vocab in zip(encodings, self._spellings)
        ]
