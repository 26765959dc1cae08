"""Word tokenization for UTF-8 text. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hitparade.llm.kernels.hashing import sliding_uint64, hash_spans
from hitparade.llm.kernels.ragged import Ragged

# Regex equivalent of the word definition above.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SPACE = ord(" ")


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase A-Z, leaving all other bytes unchanged."""
    return texts.with_values(
        texts.values | _in_char_range(texts.values, "A", "Z").view(np.uint8) << 5
    )


def word_spans(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return word start offsets per text and flat end offsets, both into ``texts.values``."""
    in_word = (texts.values != SPACE) & ~_in_char_range(texts.values, "\t", "\r")
    mid_word = np.zeros(len(in_word) + 1, bool)
    mid_word[1:-1] = in_word[:-1] & in_word[1:]
    mid_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), ends


def word_hashes(texts: Ragged) -> Ragged:
    """Hash the words of each text."""
    starts, ends = word_spans(texts)
    return starts.with_values(hash_spans(texts.values, starts.values, ends))


def normalise_words(column: pa.Array, keep_digits: bool = False) -> Ragged:
    """Lowercase each text, strip ASCII punctuation and leave a single space after each word."""
    texts = Ragged.from_arrow(
        pc.binary_join_element_wise(pc.utf8_lower(column), "", " ")
    )
    in_word = _in_char_range(texts.values, "a", "z") | (texts.values >= 128)
    if keep_digits:
        in_word |= _in_char_range(texts.values, "0", "9")
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    normalised = (texts.values - np.uint8(SPACE)) * in_word + np.uint8(SPACE)
    dropped = np.flatnonzero(~keep_mask)
    return Ragged(
        normalised[keep_mask], texts.offsets - np.searchsorted(dropped, texts.offsets)
    )


def byte_ngrams(texts: Ragged, order: int) -> Ragged:
    """Return the n-gram of ``order`` bytes (up to 8) ending at each byte, as a big-endian integer.

    Each text is left-padded with spaces.
    """
    padded = np.concatenate([np.zeros(7, np.uint8), texts.values])
    ngrams = sliding_uint64(padded, ">")[: len(texts.values)].astype(np.uint64)
    spaces = np.uint64(int.from_bytes(b" " * 8))
    for pos in range(order - 1):
        indices = texts.starts[texts.lengths > pos] + pos
        mask = np.uint64(256 ** (pos + 1) - 1)
        ngrams[indices] = ngrams[indices] & mask | spaces & ~mask
    return texts.with_values(truncate_ngrams(ngrams, order))


def truncate_ngrams(ngrams: np.ndarray, n: int) -> np.ndarray:
    """Truncate byte n-grams to their last ``n`` bytes."""
    return ngrams & np.uint64(256**n - 1)


def byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, else one from U+0100 on."""
    fallbacks = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallbacks)
        for c in map(chr, range(256))
    ]
