"""Link the members of a large group of near-duplicates without pairwise comparisons.

For any set C, two sets X and Y share at least ``|X & C| + |Y & C| - |C|`` tokens. At a threshold t, all sets with
``(1 + t) * (2 * |X & C| - |C|) >= 2 * t * |X|`` therefore form a *clique*: each set's links follow from its overlap
with the *centre* C alone. The centre of an oversized bin consists of the tokens found in a majority of the sets in its
first partition. A poor centre shrinks the clique and leaves more pairs for the tiled comparison, but never changes the
result.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from rungwise.functions.syntax import to_columns
from rungwise.llm.ragged import segment_sums
from rungwise.llm.words import hash_shingles
from rungwise.operators.reshaping import with_group_totals


@dataclass(frozen=True)
class _CentreMatcher:
    width: int
    threshold: Fraction

    def choose(self, partition: pa.Table) -> pa.Table:
        tokens, set_counts = np.unique(
            hash_shingles(partition["text"], self.width)[0], return_counts=True
        )
        centre = tokens[2 * set_counts > partition.num_rows].tobytes()
        return (
            partition.select(["bin", "parts"])
            .slice(0, 1)
            .append_column("centre", pa.array([centre], pa.binary()))
        )

    def gather(self, partition: pa.Table, centres: pa.Table) -> pa.Table:
        """Return the sets in a partition that meet the clique condition for their bin's centre, if there is one."""
        centre = np.frombuffer(b"".join(centres["centre"].to_pylist()), np.uint64)
        members = partition.select(["set_id", "copies", "parts"])
        if partition.num_rows:
            hashes, bounds = hash_shingles(partition["text"], self.width)
            numerator, denominator = self.threshold.as_integer_ratio()
            overlaps = segment_sums(np.isin(hashes, centre), bounds)
            members = members.filter(
                (numerator + denominator) * (2 * overlaps - len(centre))
                >= 2 * numerator * np.diff(bounds)
            )
        return members.append_column(
            "clique",
            pa.array([xxhash.xxh3_128_digest(centre)] * members.num_rows, pa.binary()),
        )


def find_cliques(
    oversized_bins_df: DataFrame, shingle_width: int, threshold: Fraction
) -> DataFrame:
    """Return ``set_id``, ``copies`` and ``clique`` for every set that belongs to a clique.

    A set in several cliques is assigned to the one from the largest bin. ``oversized_bins_df`` has the ``set_id``,
    ``copies`` and ``text`` of every set in a ``bin`` that is split into ``parts`` partitions.
    """
    matcher = _CentreMatcher(shingle_width, threshold)
    partitioned_df = oversized_bins_df.selectExpr(
        "bin",
        "parts",
        "pmod(xxhash64(set_id), parts) AS part",
        "set_id",
        "copies",
        "text",
    )
    centres_df = (
        partitioned_df.filter("part = 0")
        .groupBy("bin")
        .applyInArrow(
            lambda partition: matcher.choose(partition),
            "bin BIGINT, parts BIGINT, centre BINARY",
        )
        .selectExpr("bin", "explode(sequence(0, parts - 1)) AS part", "centre")
    )
    members_df = (
        partitioned_df.groupBy("bin", "part")
        .cogroup(centres_df.groupBy("bin", "part"))
        .applyInArrow(
            lambda partition, centres: matcher.gather(partition, centres),
            "set_id BINARY, copies BIGINT, parts BIGINT, clique BINARY",
        )
    )
    return members_df.groupBy("set_id", "copies").agg(
        *to_columns("max(struct(parts, clique)).clique AS clique")
    )


def build_clique_forests(cliques_df: DataFrame) -> DataFrame:
    """Turn each clique into a star graph around its ``root``, counting each set's ``links`` to other sets' documents."""
    with_totals_df = with_group_totals(
        cliques_df, ["clique"], ["min(set_id) AS root", "sum(copies) AS documents"]
    )
    return with_totals_df.selectExpr("set_id", "root", "documents - copies AS links")
