"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Prefix filtering: sort each document's shingles by document frequency. Two similar sets must share a token in their
   *prefixes*, so documents that share no prefix token with any other document are pruned here.
2. Deduplicate identical sets, as well as matching sets that differ only in shingles unique to one document, such as
   serial numbers in a template. Each such group then costs as much as a single document.
3. Assign posting lists with the same minimum member to the same *bin*. The lists of a near-duplicate group mostly
   share that member, so each text is shuffled to a few bins rather than once per prefix token.
4. In bins too large for one task, link the sets near the centre without pairwise comparison (see ``cliques``).
5. Split each oversized bin into parts. Every pair of parts that are not from the same clique is a *tile*. Tiles are
   joined with a skipping index (see ``skipping``); a pair counts only in the bin that owns its first common token.
6. Instead of pairs, each tile emits per-set link counts and a spanning forest. The forests are then merged into
   connected components.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from rungwise.functions.syntax import to_columns
from rungwise.llm.cliques import build_clique_forests, find_cliques
from rungwise.llm.counting import CHUNK_BYTES, join_with_counts
from rungwise.llm.ragged import (
    lengths_to_bounds,
    list_array,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from rungwise.llm.rows import DOCUMENT_KEY, restore_columns, stash_columns, clean_text
from rungwise.llm.skipping import (
    Prefixes,
    EncodedSets,
    SkippingIndex,
    verify_candidates,
)
from rungwise.llm.words import hash_shingles
from rungwise.operators.graph import connected_components
from rungwise.operators.joins import null_safe_join
from rungwise.operators.reshaping import with_group_totals
from rungwise.sources.scratch import ScratchTables, materialize

PART_BYTES = 2 * 1024 * 1024

# Frequencies only determine token order, so a key collision can slow the join down but cannot drop a link.
_KEY_BITS = 28

# Minimum weight of a set, in bytes. This bounds the number of sets per tile as well as their total text size.
_MIN_WEIGHT = 2048

_PROFILE_SCHEMA = "n_shingles BIGINT, set_id BINARY, n_unshared BIGINT, prefix ARRAY<BIGINT>, text STRING"


class _ShingleSets:
    """The shingle sets of a chunk of documents."""

    def __init__(self, chunk: pa.Table, shingle_words: int, threshold: Fraction):
        self.chunk, self.threshold = chunk, threshold
        self.hashes, self.bounds = hash_shingles(chunk["text"], shingle_words)
        self.rows = parent_indices(np.diff(self.bounds))

    def finish(self, total_counts: np.ndarray, own_counts: np.ndarray) -> pa.Table:
        """Build one profile per document. ``prefix`` and ``text`` are populated only if a prefix token is shared."""
        sizes = np.diff(self.bounds)
        numerator, denominator = self.threshold.as_integer_ratio()
        prefix_ends = np.minimum(
            sizes, sizes * (denominator - numerator) // denominator + 1
        )
        n_unshared = segment_sums(total_counts == 1, self.bounds)
        prefix_lengths = np.maximum(prefix_ends - n_unshared, 0)
        spans = [slice(*pair) for pair in pairwise(self.bounds.tolist())]
        # Equal-sized sets with the same shared shingles have the same matches; merge them if they also match each other.
        is_mergeable = (numerator + denominator) * (
            sizes - n_unshared
        ) >= 2 * numerator * sizes
        in_digest = (total_counts > 1) | ~is_mergeable[self.rows]
        digests = [
            xxhash.xxh3_128_digest(
                self.hashes[span][in_digest[span]], span.stop - span.start
            )
            for span in spans
        ]
        prefixes = [self.hashes[:0]]
        for row in np.flatnonzero(prefix_lengths):
            frequency_order = np.argsort(total_counts[spans[row]], kind="stable")
            prefixes.append(
                self.hashes[spans[row]][
                    frequency_order[n_unshared[row] : prefix_ends[row]]
                ]
            )
        return pa.table(
            {
                "n_shingles": sizes,
                "set_id": pa.array(digests, pa.binary(), mask=sizes == 0),
                "n_unshared": n_unshared,
                "prefix": list_array(
                    np.concatenate(prefixes).view(np.int64),
                    lengths_to_bounds(prefix_lengths),
                ),
                "text": pc.if_else(prefix_lengths > 0, self.chunk["text"], None),
            }
        )


@dataclass(frozen=True)
class _SimilarityJoiner:
    width: int
    threshold: Fraction

    def shingle(self, chunk: pa.Table) -> _ShingleSets:
        return _ShingleSets(chunk, self.width, self.threshold)

    def join_tile(self, tile: pa.Table) -> pa.Table:
        """Return each linked set in the tile, with its count of matching documents there and its spanning tree root."""
        tile = tile.sort_by([("n_shingles", "ascending"), ("set_id", "ascending")])
        sets = EncodedSets(*hash_shingles(tile["text"], self.width))
        prefixes = _prefixes(tile)
        part, other_part, copies = (
            tile[name].to_numpy() for name in ("part", "other_part", "copies")
        )
        indexes = {
            side: SkippingIndex(prefixes, sets.sizes, part == side, self.threshold)
            for side in set(other_part)
        }
        clique_ids = (
            tile["clique"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        index_hits = (
            indexes[side].candidates(probe) for probe, side in enumerate(other_part)
        )
        candidates = {
            probe: hits[clique_ids[hits] != clique_ids[probe]]
            for probe, hits in enumerate(index_hits)
        }

        link_counts = np.zeros(tile.num_rows, np.int64)
        roots = np.arange(tile.num_rows)
        for probe, hits, overlaps in verify_candidates(sets, candidates):
            matches = hits[
                overlaps
                >= indexes[other_part[probe]].least_overlap(
                    sets.sizes[probe], sets.sizes[hits]
                )
            ]
            link_counts[probe] += copies[matches].sum()
            link_counts[matches] += copies[probe]
            merge_mask = np.zeros(tile.num_rows, bool)
            merge_mask[roots[matches]] = merge_mask[roots[probe]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
        forest = pa.table(
            {
                "set_id": tile["set_id"],
                "root": tile["set_id"].take(roots),
                "links": link_counts,
            }
        )
        return forest.filter(link_counts > 0)


def _prefixes(tile: pa.Table) -> Prefixes:
    lengths = pc.list_value_length(tile["prefix"]).to_numpy()
    bounds = lengths_to_bounds(lengths)
    is_owned = np.zeros(bounds[-1], bool)
    parent_rows = parent_indices(pc.list_value_length(tile["owned"]).to_numpy())
    is_owned[bounds[parent_rows] + pc.list_flatten(tile["owned"]).to_numpy()] = True
    positions = concat_ranges(tile["n_unshared"].to_numpy(), lengths)
    return Prefixes(
        bounds, pc.list_flatten(tile["prefix"]).to_numpy(), positions, is_owned
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per set with a shared prefix token, with its number of ``copies`` and ``weight`` in bytes."""
    min_exprs = (
        f"min({name}) AS {name}"
        for name in ("n_shingles", "n_unshared", "prefix", "text")
    )
    sets = (
        profiles.filter("text IS NOT NULL")
        .groupBy("set_id")
        .agg(*to_columns("count(*) AS copies", *min_exprs))
    )
    return sets.selectExpr(
        "*", f"greatest(octet_length(text), {_MIN_WEIGHT}) AS weight"
    )


def _assign_bins(sets: DataFrame, part_bytes: int) -> DataFrame:
    """Return one row per set and ``bin`` whose posting lists contain it, with the prefix positions of their tokens."""
    total_weight = sets.selectExpr("coalesce(sum(weight), 0)").first()[0]
    # A set is replicated to up to two or three bins, and most bins should fit in one tile.
    n_bins = max(
        ceil(1.5 * total_weight / part_bytes),
        sets.sparkSession.sparkContext.defaultParallelism,
    )
    postings = sets.selectExpr(
        "set_id", "weight", "posexplode(prefix) AS (place, token)"
    )
    token_bins = postings.groupBy("token").agg(
        *to_columns(
            f"pmod(min(xxhash64(set_id)), {n_bins}) AS bin", "count(*) AS entries"
        )
    )
    return (
        null_safe_join(postings, token_bins.filter("entries > 1"), ["token"])
        .groupBy("set_id", "weight", "bin")
        .agg(*to_columns("collect_list(place) AS owned"))
    )


def _num_parts(n_sets_expr: str, weight_expr: str, part_bytes: int) -> str:
    return f"least({n_sets_expr}, ceil(({weight_expr}) / {part_bytes}))"


def _get_oversized_bin_members(
    sets: DataFrame, members: DataFrame, part_bytes: int
) -> DataFrame:
    """Return the members of bins that exceed the capacity of one tile (two parts)."""
    with_parts = with_group_totals(
        members,
        ["bin"],
        [f"{_num_parts('count(*)', 'sum(weight)', part_bytes)} AS parts"],
    )
    return with_parts.filter("parts > 2").join(
        sets.select("set_id", "copies", "text"), "set_id"
    )


def _plan_bin_layouts(members: DataFrame, part_bytes: int) -> DataFrame:
    """Compute the number of parts for each bin.

    ``inner_parts`` hold the largest clique by weight, if it exceeds ``part_bytes``; ``outer_parts`` hold the rest.
    """
    return (
        members.groupBy("bin", "clique")
        .agg(*to_columns("sum(weight) AS weight", "count(*) AS n_sets"))
        .groupBy("bin")
        .agg(
            *to_columns(
                "sum(weight) AS total_weight",
                "sum(n_sets) AS total_sets",
                f"max(struct(weight, n_sets, clique)) FILTER (WHERE weight > {part_bytes}) AS heaviest",
            )
        )
        .selectExpr(
            "*",
            "coalesce(heaviest.weight, 0) AS weight",
            "coalesce(heaviest.n_sets, 0) AS n_sets",
        )
        .selectExpr(
            "bin",
            "heaviest.clique AS inner_clique",
            f"{_num_parts('n_sets', 'weight', part_bytes)} AS inner_parts",
            f"""if(n_sets = 0 AND total_weight <= {2 * part_bytes},
                1, {_num_parts("total_sets - n_sets", "total_weight - weight", part_bytes)}) AS outer_parts""",
        )
    )


def _assign_tiles(
    sets: DataFrame, members: DataFrame, cliques: DataFrame, part_bytes: int
) -> DataFrame:
    """Replicate each bin member once per ``other_part`` that its ``part`` must be compared with.

    Inner parts are compared only with outer parts.
    """
    members = members.join(cliques, "set_id", "left").selectExpr(
        *members.columns, "coalesce(clique, set_id) AS clique"
    )
    hash_expr = "xxhash64(bin, set_id)"
    return (
        null_safe_join(members, _plan_bin_layouts(members, part_bytes), ["bin"])
        .selectExpr(
            *members.drop("weight").columns,
            f"if(clique = inner_clique, outer_parts + pmod({hash_expr}, inner_parts), pmod({hash_expr}, outer_parts)) AS part",
            "outer_parts + if(clique = inner_clique, 0, inner_parts) AS n_met",
        )
        .filter("n_met > 0")
        .join(sets.drop("weight"), "set_id")
        .selectExpr("*", "explode(sequence(0, n_met - 1)) AS other_part")
        .selectExpr(
            "*",
            "least(part, other_part) AS low_part",
            "greatest(part, other_part) AS high_part",
        )
    )


def _forests(tiles: DataFrame, similarity: _SimilarityJoiner) -> DataFrame:
    return tiles.groupBy("bin", "low_part", "high_part").applyInArrow(
        lambda tile: similarity.join_tile(tile),
        "set_id BINARY, root BINARY, links BIGINT",
    )


def _find_linked_sets(profiles: DataFrame, forests: DataFrame) -> DataFrame:
    """Return each set whose documents have links, with its link count, ``first`` document and ``component``."""
    documents = profiles.filter("set_id IS NOT NULL").selectExpr(
        "set_id", "struct(document.doc_id IS NULL AS is_nameless, document) AS first"
    )
    components = connected_components(
        forests.selectExpr("set_id AS src", "root AS dst")
    )
    return (
        documents.unionByName(
            forests.select("set_id", "links"), allowMissingColumns=True
        )
        .unionByName(
            components.selectExpr("vertex AS set_id", "component"),
            allowMissingColumns=True,
        )
        .groupBy("set_id")
        .agg(
            *to_columns(
                "count(first) - 1 + coalesce(sum(links), 0) AS n_links",
                "min(first) AS first",
                "coalesce(min(component), set_id) AS component",
            )
        )
        .filter("n_links > 0")
    )


def _assign_clusters(profiles: DataFrame, linked_sets: DataFrame) -> DataFrame:
    representatives = with_group_totals(
        linked_sets, ["component"], ["min(first).document AS representative"]
    )
    return profiles.join(representatives, "set_id", "left").selectExpr(
        "document",
        "n_shingles",
        "coalesce(representative, document).doc_id AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(representative = document, true) AS is_representative",
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, threshold: float, part_bytes: int
) -> DataFrame:
    """Materialize one cluster assignment per ``document`` and clean up the intermediate tables."""
    similarity = _SimilarityJoiner(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    if shingle_words < 1 or not 0 < similarity.threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    texts = docs.selectExpr(
        f"{DOCUMENT_KEY} AS document",
        f"{clean_text('text')} AS text",
        "true AS counted",
    )
    lazy_profiles = join_with_counts(
        texts, similarity.shingle, _PROFILE_SCHEMA, _KEY_BITS, CHUNK_BYTES
    )
    with ScratchTables(docs.sparkSession) as tables:
        profiles = tables.store(lazy_profiles, "profiles")
        sets = tables.store(_deduplicate_sets(profiles), "sets")
        members = tables.store(_assign_bins(sets, part_bytes), "bin-members")
        oversized_bin_members = _get_oversized_bin_members(sets, members, part_bytes)
        cliques = tables.store(
            find_cliques(oversized_bin_members, similarity.width, similarity.threshold),
            "cliques",
        )
        tiles = _assign_tiles(sets, members, cliques, part_bytes)
        forests = tables.store(
            _forests(tiles, similarity).unionByName(build_clique_forests(cliques)),
            "forests",
        )
        linked_sets = tables.store(_find_linked_sets(profiles, forests), "linked-sets")
        return materialize(
            _assign_clusters(profiles, linked_sets), "similarity-classes"
        )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id``, ``n_links`` and ``is_representative`` to every document.

    Text is split on ASCII whitespace, and A-Z are lowercased. A document's shingle set contains its distinct n-grams
    of ``shingle_words`` words; a shorter document has a single shingle of all its words. Two documents are linked if
    their Jaccard similarity is at least ``threshold``, using exact arithmetic. ``n_links`` is the number of other
    documents linked to this one, and ``component_id`` is the smallest id in its connected component. The document
    with that id is the representative. Null ids sort last, and ties are broken by a hash of the text.

    A text without words has no links. Duplicate rows count as one document and are not linked to each other.
    ``part_bytes`` bounds memory use per task and does not affect the result.
    """
    clusters = _cluster_documents(docs, shingle_words, threshold, part_bytes)
    joined = stash_columns(docs, document=DOCUMENT_KEY).join(
        clusters, "document", "left"
    )
    return restore_columns(
        docs, joined, "n_shingles", "component_id", "n_links", "is_representative"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Keep only the ``jaccard_join`` representatives, with the schema of ``docs``. Duplicate rows are kept once."""
    representatives = _cluster_documents(
        docs, shingle_words, threshold, part_bytes
    ).filter("is_representative")
    representative_rows = stash_columns(docs, document=DOCUMENT_KEY).join(
        representatives, "document", "left_semi"
    )
    return restore_columns(docs, representative_rows.dropDuplicates(["document"]))
