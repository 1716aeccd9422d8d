"""Byte-level byte-pair encoding (BPE) and decoding with a given table of merge ranks.

The distinct pieces (pre-tokens) of a batch are bucketed by length, and each bucket is padded to a matrix of byte
tokens. In every iteration, each row merges its leftmost lowest-ranked pair, the matrix shrinks by one column, and the
two pairs adjacent to the merge are looked up in a hash table. Rows with no mergeable pair leave the active set.
"""

import heapq
from base64 import b64decode
from collections.abc import Mapping
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from rungwise.llm.batches import struct_array, with_arrow_udf_columns
from rungwise.llm.ragged import (
    binary_array,
    lengths_to_bounds,
    get_bytes_and_bounds,
    list_array,
    concat_ranges,
    segment_sums,
)
from rungwise.llm.rows import clean_text

# The pre-tokenization pattern used by GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel for "no token" in a token matrix and "no merge" in a rank matrix.
_NO_RANK = np.iinfo(np.int32).max

# Each piece goes to the narrowest bucket that fits it. The cost of a row is quadratic in its length, so the rare piece
# that exceeds the widest bucket falls back to a heap, which applies the same merges in the same order.
_BUCKET_WIDTHS = (0, 4, 8, 12, 16, 24, 32, 64, 128, 256, 512)


class PairRankTable:
    """A linear-probing hash table that maps each mergeable token pair to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._bits = (2 * len(pair_ranks) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        for (key, rank), slot in zip(
            pair_ranks.items(), self._home(np.fromiter(pair_ranks, np.int64)).tolist()
        ):
            while self._keys[slot] >= 0:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._ranks[slot] = key, rank

    def _home(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's initial slot by Fibonacci hashing: the high bits of key * (2^64 / golden ratio)."""
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 64 - self._bits
        ).view(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        pending = np.arange(keys.size)
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys >= 0) & (slot_keys != keys[pending])]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)


def merge_matrix(tokens: np.ndarray, pair_ranks: PairRankTable) -> np.ndarray:
    """Apply all BPE merges to every row. Rows must be right-padded by at least one column, and remain padded."""
    merged = np.full_like(tokens, _NO_RANK)
    ranks = pair_ranks.lookup(tokens, np.roll(tokens, -1, axis=1))
    active_rows = np.arange(len(tokens))
    while len(active_rows):
        width = tokens.shape[1]
        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
        can_merge = min_ranks != _NO_RANK
        merged[active_rows[~can_merge], :width] = tokens[~can_merge]

        keep_mask = can_merge[:, None] & (np.arange(width) != merge_pos[:, None] + 1)
        active_rows, merge_pos, min_ranks = (
            active_rows[can_merge],
            merge_pos[can_merge],
            min_ranks[can_merge],
        )
        tokens, ranks = (
            matrix[keep_mask].reshape(len(merge_pos), width - 1)
            for matrix in (tokens, ranks)
        )
        rows = np.arange(len(merge_pos))
        tokens[rows, merge_pos] = min_ranks
        ranks[rows, merge_pos] = pair_ranks.lookup(
            min_ranks, tokens[rows, merge_pos + 1]
        )
        # At position 0, index -1 wraps around to the padding in the last column, which never merges.
        ranks[rows, merge_pos - 1] = pair_ranks.lookup(
            tokens[rows, merge_pos - 1], min_ranks
        )
    return merged


def merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one piece in O(n log n). Tokens are indexed by start offset; an end of 0 marks one that was merged away."""
    ends = list(range(1, len(piece) + 1))
    prev_starts = list(range(-1, len(piece)))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int) -> None:
        if (
            start >= 0
            and (middle := ends[start]) < len(piece)
            and (pair := piece[start : ends[middle]]) in ranks
        ):
            heapq.heappush(heap, (ranks[pair], start, middle, ends[middle]))

    for start in range(len(piece)):
        push_candidate(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_candidate(start)
            push_candidate(prev_starts[start])
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


class ByteTokenizer:
    """A byte-level BPE tokenizer with no special tokens. Token ids are ranks, and all 256 bytes must be tokens.

    ``pattern`` must have no capturing groups and must never match the empty string.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        id_to_token = {rank: token for token, rank in ranks.items()}
        if len(id_to_token) < len(ranks) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "Every token needs a rank of its own, and every single byte must be a token"
            )
        self._ranks = dict(ranks)
        self._pairs = PairRankTable(ranks)
        self._pattern = regex.compile(pattern)
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "ByteTokenizer":
        """Load a vocabulary with one base64 token and its rank per line. Executors do not need access to the file."""
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({b64decode(token): int(rank) for token, rank in entries}, pattern)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, bounds = get_bytes_and_bounds(pieces)
        # A piece's tokens are written at the offsets of its leading bytes. Pieces in the vocabulary skip merging.
        vocab_ids = pc.index_in(pieces, self._spellings).fill_null(_NO_RANK).to_numpy()
        tokens = np.full(len(data), _NO_RANK, np.int32)
        tokens[bounds[:-1]] = vocab_ids
        lengths = np.where(vocab_ids == _NO_RANK, np.diff(bounds), 0)
        for prev_width, width in pairwise(_BUCKET_WIDTHS):
            bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            positions = concat_ranges(bounds[bucket], lengths[bucket])
            byte_mask = np.arange(width + 1) < lengths[bucket, None]
            matrix = np.full(byte_mask.shape, _NO_RANK, np.int32)
            matrix[byte_mask] = self._byte_tokens[data[positions]]
            tokens[positions] = merge_matrix(matrix, self._pairs)[byte_mask]
        for piece_idx in np.flatnonzero(lengths > _BUCKET_WIDTHS[-1]):
            merged = merge_long_piece(pieces[piece_idx].as_py(), self._ranks)
            tokens[bounds[piece_idx] : bounds[piece_idx] + len(merged)] = merged
        is_token = tokens != _NO_RANK
        return list_array(tokens[is_token], lengths_to_bounds(is_token)[bounds])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as lists of token ids. ``texts`` must not contain nulls."""
        pieces = [
            self._pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        piece_dict = pa.array(
            list(chain.from_iterable(pieces)), pa.binary()
        ).dictionary_encode()
        encoded = self._encode_pieces(piece_dict.dictionary).take(piece_dict.indices)
        text_bounds = lengths_to_bounds(np.fromiter(map(len, pieces), np.int64))
        return list_array(encoded.values, encoded.offsets.to_numpy()[text_bounds])

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to bytes. A null list yields empty bytes; a null or unknown id yields null."""
        bounds = lengths_to_bounds(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        flat_ids = pc.list_flatten(token_ids).fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        data, token_bounds = get_bytes_and_bounds(token_bytes)
        is_valid = (
            segment_sums(token_bytes.is_null().to_numpy(zero_copy_only=False), bounds)
            == 0
        )
        return pc.if_else(is_valid, binary_array(data, token_bounds[bounds]), None)


def encode_texts(docs_df: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every document, without a shuffle.

    Each match of the tokenizer's pattern is encoded independently. Null or empty text produces no tokens, long text is
    never truncated, and duplicate rows get identical results.
    """

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        token_ids = tokenizer.encode(texts)
        return struct_array(
            token_ids=token_ids,
            n_tokens=pc.list_value_length(token_ids).cast(pa.int64()),
        )

    return with_arrow_udf_columns(
        docs_df,
        clean_text("text"),
        encode_batch,
        "token_ids ARRAY<INT>, n_tokens BIGINT",
    )


def decode_tokens(encoded_df: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. A slice of a text's ids may not be valid UTF-8.

    A null or empty list yields empty bytes, and a list containing a null or unknown id yields null.
    """

    def decode_batch(token_ids: pa.ListArray) -> pa.StructArray:
        return struct_array(decoded=tokenizer.decode(token_ids))

    return with_arrow_udf_columns(
        encoded_df, "token_ids", decode_batch, "decoded BINARY"
    )
