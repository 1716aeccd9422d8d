"""Join every n-gram in a corpus with its corpus-wide count.

In relational terms this is ``ngrams JOIN (SELECT key, count(*) FROM ngrams GROUP BY key) USING (key)``. One Spark row
per n-gram would shuffle about 20 times the corpus size, so the same plan runs on packed binary columns instead:

1. Documents are hash-partitioned into *chunks*. Each chunk explodes and pre-aggregates its n-grams, so even the most
   frequent n-gram is emitted only once per chunk.
2. The n-grams are hash-partitioned into *shards*. Each shard sums them into its partition of the count table and joins
   the totals back to them.
3. The totals are cogrouped with their original chunk. Order is preserved, so the keys need not be shuffled back.

The number of chunks and shards is chosen to give each about ``chunk_bytes`` of text, but is capped at the number of
n-grams per chunk. This limits skew: an n-gram that occurs in every chunk at most doubles the size of its shard. The cap
applies only beyond a few terabytes, and results in 20 MB chunks for a 100 TB corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, isqrt
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rungwise.llm.batches import limit_arrow_batch_size
from rungwise.llm.ragged import (
    binary_array,
    lengths_to_bounds,
    get_bytes_and_bounds,
    run_bounds,
    segment_sums,
)

CHUNK_BYTES = 3 * 1024 * 1024

_BYTES_PER_NGRAM = 4


class ExplodedNgrams(Protocol):
    """The n-gram occurrences of a chunk, with a method that turns their counts into per-document results."""

    hashes: np.ndarray
    """One hash per occurrence. Equal hashes must be ordered by ``rows``."""

    rows: np.ndarray
    """For each occurrence, the row index of its document within the chunk."""

    def finish(self, corpus_counts: np.ndarray, doc_counts: np.ndarray) -> pa.Table:
        """Return one row per document, given each occurrence's count in the corpus and in its own document."""


def encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode lists of unsigned integers as varint binaries: seven bits per byte, plus a high continuation bit."""
    widths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    offsets = lengths_to_bounds(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return binary_array(data, offsets[bounds])


def decode_varints(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varints`` back into values and bounds."""
    data, byte_bounds = get_bytes_and_bounds(encoded)
    ends = np.flatnonzero(data < 128)
    widths = np.diff(ends, prepend=-1).astype(np.uint8)
    values = data[ends].astype(np.int64)
    for offset_from_end in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > offset_from_end)
        values[pending] = (
            values[pending] << 7 | data[ends[pending] - offset_from_end] & 127
        )
    return values, np.searchsorted(ends, byte_bounds)


@dataclass(frozen=True)
class _CountJoinStages:
    """The three stages of the join. A key is a shard id followed by ``key_bits`` bits.

    Keys are sorted before the shuffle. Their low bytes are effectively random and are stored raw, while their high bits
    are delta-encoded. The lowest bit of each delta flags whether the key has an explicit count; otherwise it is 1.
    """

    explode: Callable[[pa.Table], ExplodedNgrams]
    shards: int
    key_bits: int

    @property
    def _low_bytes(self) -> int:
        return self.key_bits // 8 - 2

    def _keys(self, ngrams: ExplodedNgrams) -> np.ndarray:
        return (ngrams.hashes % np.uint64(self.shards << self.key_bits)).view(np.int64)

    def count_chunk(self, chunk: pa.Table) -> pa.Table:
        ngrams = self.explode(chunk)
        flagged_keys = np.sort(
            self._keys(ngrams) << 1 | chunk["counted"].to_numpy()[ngrams.rows]
        )
        key_bounds = run_bounds(flagged_keys >> 1)
        keys = flagged_keys[key_bounds[:-1]] >> 1
        counts = segment_sums(flagged_keys & 1, key_bounds)
        shard_bounds = run_bounds(keys >> self.key_bits)
        shard_ids, first_keys = np.divmod(keys[shard_bounds[:-1]], 1 << self.key_bits)
        low_bytes = (
            keys.astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : self._low_bytes]
            .flatten()
        )
        deltas = np.diff(keys >> 8 * self._low_bytes, prepend=0)
        deltas[shard_bounds[:-1]] = first_keys >> 8 * self._low_bytes
        has_count = counts != 1
        return pa.table(
            {
                "chunk": np.full(len(shard_ids), chunk["chunk"][0].as_py()),
                "shard": shard_ids,
                "lows": binary_array(low_bytes, shard_bounds * self._low_bytes),
                "gaps": encode_varints(deltas << 1 | has_count, shard_bounds),
                "counts": encode_varints(
                    counts[has_count], lengths_to_bounds(has_count)[shard_bounds]
                ),
            }
        )

    def join_shard(self, shard: pa.Table) -> pa.Table:
        deltas, bounds = decode_varints(shard["gaps"])
        prefix_sums = lengths_to_bounds(deltas >> 1)
        keys = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
        for low_byte in (
            get_bytes_and_bounds(shard["lows"])[0].reshape(-1, self._low_bytes).T[::-1]
        ):
            keys = keys << 8 | low_byte
        counts = np.ones(len(keys))
        counts[deltas & 1 == 1] = decode_varints(shard["counts"])[0]

        key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
        count_table = np.bincount(key_indices, counts).astype(np.int64)
        return shard.select(["chunk", "shard"]).append_column(
            "totals", encode_varints(count_table[key_indices], bounds)
        )

    def finish_chunk(self, chunk: pa.Table, shard_totals: pa.Table) -> pa.Table:
        ngrams = self.explode(chunk)
        totals, _ = decode_varints(shard_totals.sort_by("shard")["totals"])
        return ngrams.finish(*self._spread(ngrams, totals)).append_column(
            "document", chunk["document"]
        )

    def _spread(
        self, ngrams: ExplodedNgrams, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = self._keys(ngrams)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        corpus_counts = np.empty_like(order)
        doc_counts = np.empty_like(order)
        corpus_counts[order] = np.repeat(totals, np.diff(run_bounds(keys)))
        run_lengths = np.diff(run_bounds(keys, ngrams.rows[order]))
        doc_counts[order] = np.repeat(run_lengths, run_lengths)
        return corpus_counts, doc_counts


def join_with_counts(
    texts_df: DataFrame,
    explode: Callable[[pa.Table], ExplodedNgrams],
    result_schema: str,
    key_bits: int,
    chunk_bytes: int,
) -> DataFrame:
    """Return every ``document`` in ``texts_df`` with the ``result_schema`` columns from ``explode(chunk).finish``.

    ``texts_df`` has the columns ``document``, ``text`` and ``counted``, which indicates whether the row contributes to
    the counts or only looks them up. Rows are deduplicated first. Each shard identifies its n-grams (about a million)
    by ``key_bits`` bits of their hashes, so n-grams that collide on those bits share a count.
    """
    limit_arrow_batch_size(texts_df)
    # Add a fixed per-row overhead so that rows with empty text still count toward the size.
    corpus_bytes = texts_df.selectExpr(
        "coalesce(sum(octet_length(text) + 32), 0)"
    ).first()[0]
    n_partitions = min(
        ceil(corpus_bytes / chunk_bytes), isqrt(corpus_bytes // _BYTES_PER_NGRAM)
    )
    n_partitions = max(
        n_partitions, texts_df.sparkSession.sparkContext.defaultParallelism
    )
    stages = _CountJoinStages(
        explode, n_partitions, min(key_bits, 62 - n_partitions.bit_length())
    )

    def group_by_chunk():
        return (
            texts_df.selectExpr(
                "document",
                "text",
                "counted",
                f"pmod(xxhash64(document), {n_partitions}) AS chunk",
            )
            .repartition("chunk")
            .selectExpr(
                "*",
                "row_number() OVER (PARTITION BY chunk, document, counted ORDER BY chunk) AS copy",
            )
            .filter("copy = 1")
            .drop("copy")
            .groupBy("chunk")
        )

    partition_fields = "chunk BIGINT, shard BIGINT"
    payload_fields = "lows BINARY, gaps BINARY, counts BINARY"
    counts_df = group_by_chunk().applyInArrow(
        lambda chunk: stages.count_chunk(chunk), f"{partition_fields}, {payload_fields}"
    )
    totals_df = counts_df.groupBy("shard").applyInArrow(
        lambda shard: stages.join_shard(shard), f"{partition_fields}, totals BINARY"
    )
    output_schema = StructType.fromDDL(result_schema).add(texts_df.schema["document"])
    cogrouped = group_by_chunk().cogroup(totals_df.groupBy("chunk"))
    return cogrouped.applyInArrow(
        lambda chunk, totals: stages.finish_chunk(chunk, totals), output_schema
    )
