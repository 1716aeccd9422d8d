"""Vectorised word tokenization and n-gram hashing for batches of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rungwise.llm.ragged import (
    binary_array,
    lengths_to_bounds,
    get_bytes_and_bounds,
    parent_indices,
    concat_ranges,
    run_bounds,
)

# Lookup tables of the bytes that can be part of a token. Non-ASCII bytes always qualify.
_IS_NON_SPACE_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_IS_ALPHANUMERIC_BYTE = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. Text ``i`` consists of ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return parent_indices(self.counts)

    @property
    def places(self) -> np.ndarray:
        """The zero-based position of each token within its text."""
        return np.arange(len(self.ids)) - np.repeat(self.bounds[:-1], self.counts)

    def ngram_hashes(self, order: int) -> np.ndarray:
        """Return 64-bit hashes for n up to ``order``, where ``[n - 1, i]`` is the n-gram ending at token ``i``.

        An entry is undefined if fewer than n - 1 tokens precede token ``i`` in the same text.
        """
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.zeros((order, len(self.ids)), np.uint64)
        hashes[0] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]
        for order_idx in range(1, order):
            hashes[order_idx, 1:] = mix64(hashes[order_idx - 1, :-1]) + hashes[0, 1:]
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _tokenize(texts: pa.Array, is_token_byte: np.ndarray) -> TokenizedTexts:
    data, text_bounds = get_bytes_and_bounds(texts)
    in_token = is_token_byte[data]
    prev_in_token = np.concatenate([[False], in_token])
    prev_in_token[text_bounds] = False
    is_start = in_token & ~prev_in_token[:-1]
    token_bytes = data[in_token]
    tokens = binary_array(
        token_bytes, np.append(np.flatnonzero(is_start[in_token]), len(token_bytes))
    ).dictionary_encode()
    bounds = np.searchsorted(np.flatnonzero(is_start), text_bounds)
    return TokenizedTexts(
        tokens.dictionary.cast(pa.string()), tokens.indices.to_numpy(), bounds
    )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return _tokenize(pc.ascii_lower(texts), _IS_NON_SPACE_BYTE)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase runs of Unicode letters and digits."""
    return _tokenize(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "),
        _IS_ALPHANUMERIC_BYTE,
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the per-text offsets into them."""
    tokens = tokenize_whitespace(texts)
    context_sizes = np.minimum(tokens.counts, width) - 1
    lengths = np.where(tokens.counts > 0, tokens.counts - context_sizes, 0)
    hashes = tokens.ngram_hashes(width)[
        np.repeat(context_sizes, lengths),
        concat_ranges(tokens.bounds[:-1] + context_sizes, lengths),
    ]
    bounds = lengths_to_bounds(lengths)
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    unique_indices = run_bounds(hashes, parent_indices(lengths))[:-1]
    return hashes[unique_indices], np.searchsorted(unique_indices, bounds)
