"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a small DataFrame, built and probed in SQL."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungwise.functions.syntax import to_columns

# A block is one cache line of eight 64-bit lanes. Each key sets one bit in every lane of its block.
_LANES = [f"_lane_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_LANES)

MAX_BLOCKS = 2**19


def _with_block_and_hash(df: DataFrame, key_col: str, n_blocks: int) -> DataFrame:
    # Make the block non-nullable; otherwise Spark evaluates the key a second time for the null check.
    block_expr = f"coalesce(pmod(xxhash64({key_col}), {n_blocks}), 0)"
    return df.selectExpr(
        "*", f"{block_expr} AS _block", f"xxhash64(1, {key_col}) AS _bits"
    )


def _bit_mask(lane: str) -> str:
    return f"shiftleft(1L, int(shiftright(_bits, {6 * _LANES.index(lane)}) & 63))"


@dataclass(frozen=True)
class BloomFilter:
    """A sparse Bloom filter of ``n_blocks`` blocks. ``blocks`` holds only those with at least one bit set."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_col: str,
        bits_per_key: int = 16,
        max_blocks: int = MAX_BLOCKS,
    ) -> "BloomFilter":
        """Build a filter from a column. At 16 bits per key, the false positive rate is about 0.1%.

        The filter is capped at ``max_blocks`` rows (32 MB of bits by default), so it is safe to broadcast. Exceeding
        that capacity raises the false positive rate but never causes false negatives.
        """
        n_blocks = min(df.count() * bits_per_key // _BLOCK_BITS + 1, max_blocks)
        lane_aggs = to_columns(
            *(f"bit_or({_bit_mask(lane)}) AS {lane}" for lane in _LANES)
        )
        return cls(
            _with_block_and_hash(df.select(key_col), key_col, n_blocks)
            .groupBy("_block")
            .agg(*lane_aggs),
            n_blocks,
        )

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is true if ``key_col`` may be in the filter, without shuffling ``df``."""
        all_bits_set = " AND ".join(
            [
                "_lane_0 IS NOT NULL",
                *(f"({lane} & {_bit_mask(lane)}) != 0" for lane in _LANES),
            ]
        )
        joined_df = _with_block_and_hash(df, key_col, self.n_blocks).join(
            F.broadcast(self.blocks), "_block", "left"
        )
        return joined_df.selectExpr(*df.columns, f"{all_bits_set} AS {output_col}")
