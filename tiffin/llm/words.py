"""Vectorised word tokenisation and n-gram fingerprinting for batches of text.

All separators are ASCII, so tokenisation runs directly on UTF-8 bytes. Null texts produce no words.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tiffin.llm.arrays import (
    binary_array,
    range_mask,
    lengths_to_offsets,
    unpack_binary,
)

# Odd 64-bit multiplier derived from the fractional part of the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_WHITE_SPACE = b" \t\n\v\f\r"


class TokenizerConfig(NamedTuple):
    """Tokenizer settings: the separator bytes and whether to lowercase ASCII letters."""

    separators: bytes
    lower: bool


VERBATIM = TokenizerConfig(_WHITE_SPACE, lower=False)
LOWER_CASE = TokenizerConfig(_WHITE_SPACE, lower=True)
UNPUNCTUATED = TokenizerConfig(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower=True
)


class Words(NamedTuple):
    """Dictionary-encoded words. ``codes[offsets[i]:offsets[i + 1]]`` indexes ``vocabulary`` for text ``i``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each position to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.lengths()) - np.arange(len(self.codes))

    def fingerprints(self) -> np.ndarray:
        """Return the fingerprint of each word occurrence."""
        return word_fingerprints(self.vocabulary)[self.codes]


def encode_words(texts: pa.Array, config: TokenizerConfig) -> Words:
    """Tokenise texts and dictionary-encode the words."""
    offsets, words = split_words(texts, config)
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_words(
    texts: pa.Array, config: TokenizerConfig
) -> tuple[np.ndarray, pa.Array]:
    """Tokenise texts, returning per-text word offsets and a flat binary array of all words."""
    text_offsets, data = unpack_binary(texts, np.uint8)
    raw = data.tobytes()
    starts, ends = _word_bounds(raw, text_offsets, config)
    word_bytes = raw.translate(
        bytes(range(256)).lower() if config.lower else None, config.separators
    )
    words = binary_array(
        lengths_to_offsets(ends - starts), np.frombuffer(word_bytes, np.uint8)
    )
    return np.searchsorted(starts, text_offsets), words


def count_words(texts: pa.Array, config: TokenizerConfig) -> np.ndarray:
    """Count the words in each text."""
    text_offsets, data = unpack_binary(texts, np.uint8)
    return np.diff(
        np.searchsorted(
            _word_bounds(data.tobytes(), text_offsets, config)[0], text_offsets
        )
    )


def join_words(offsets: np.ndarray, words: pa.Array) -> pa.Array:
    """Join each list of words into a space-separated string."""
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, words),
        pa.scalar(b" ", pa.large_binary()),
    )
    return joined.view(pa.large_string())


def remove_words(
    texts: pa.Array, config: TokenizerConfig, drop_mask: np.ndarray
) -> pa.Array:
    """Remove the words selected by ``drop_mask``, along with their trailing separators."""
    text_offsets, data = unpack_binary(texts, np.uint8)
    starts = _word_bounds(data.tobytes(), text_offsets, config)[0]
    text_ends = text_offsets[np.searchsorted(text_offsets, starts, side="right")]
    ends = np.minimum(np.append(starts, len(data))[1:], text_ends)
    keep_byte_mask = ~range_mask(len(data), starts[drop_mask], ends[drop_mask])
    return binary_array(
        lengths_to_offsets(keep_byte_mask)[text_offsets], data[keep_byte_mask]
    ).view(pa.large_string())


def word_fingerprints(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word that is stable across batches."""
    hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(words))


def extend_fingerprints(
    fingerprints: np.ndarray, next_word_hashes: np.ndarray
) -> np.ndarray:
    """Extend each n-gram fingerprint with the hash of the next word."""
    mixed = fingerprints * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += next_word_hashes
    return mixed


def ngram_fingerprints(words: Words, ngram_size: int) -> np.ndarray:
    """Fingerprint the n-gram starting at each word, truncating n-grams at the end of each text."""
    word_hashes = words.fingerprints()
    remaining = words.remaining()
    ngram_hashes = word_hashes
    for shift in range(1, ngram_size):
        ngram_hashes = extend_fingerprints(
            ngram_hashes, np.roll(word_hashes, -shift) * (remaining > shift)
        )
    return ngram_hashes


def _word_bounds(
    raw: bytes, text_offsets: np.ndarray, config: TokenizerConfig
) -> tuple[np.ndarray, np.ndarray]:
    is_word_byte = np.frombuffer(
        raw.translate(bytes(code not in config.separators for code in range(256))), bool
    )
    # True at each byte boundary where both adjacent bytes belong to the same word.
    same_word = np.zeros(len(raw) + 1, bool)
    same_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    same_word[text_offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~same_word[:-1]),
        np.flatnonzero(is_word_byte & ~same_word[1:]) + 1,
    )
