from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from rungwise.llm import jaccard, queries
from rungwise.llm.jaccard import drop_near_duplicates, jaccard_join
from rungwise.llm.ragged import lengths_to_bounds
from rungwise.llm.skipping import (
    Prefixes,
    EncodedSets,
    SkippingIndex,
    verify_candidates,
)
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    read_column,
)


def brute_force_jaccard(texts, shingle_size, threshold):
    """Return each text's shingle count, component ID and link count by comparing all pairs that share a shingle."""
    sets, inverted_index = [], defaultdict(list)
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
        for shingle in sets[-1]:
            inverted_index[shingle].append(doc_id)
    components, link_counts = list(range(len(texts))), Counter()
    for left, right in {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }:
        overlap = len(sets[left] & sets[right])
        if Fraction(overlap, len(sets[left]) + len(sets[right]) - overlap) >= Fraction(
            str(threshold)
        ):
            link_counts.update([left, right])
            low, high = sorted([components[left], components[right]])
            components = [
                low if component == high else component for component in components
            ]
    return [
        (len(sets[doc_id]), components[doc_id], link_counts[doc_id])
        for doc_id in range(len(texts))
    ]


def make_chained_near_duplicates(seed, n_texts):
    """Generate small-vocabulary texts, most copied from an earlier one with up to two edits, so many pairs are near any threshold."""
    rng, texts = Random(seed), []
    for i in range(n_texts):
        is_copy = texts and rng.random() < 0.9
        words = (
            rng.choice(texts)
            if is_copy
            else random_text(i, rng.choice([1, 4, 12, 30, 90]), 40)
        ).split()
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = random_text(
                rng.randrange(999), rng.randrange(2), 40
            ).split()
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, threshold, part_bytes",
    [(3, 0.9, 2**21), (5, 0.8, 40_000), (1, 0.5, 200_000), (2, 1, 1)],
)
def test_join_matches_brute_force_across_tile_sizes(
    spark, width, threshold, part_bytes
):
    texts = (
        make_chained_near_duplicates(width, 60 if part_bytes == 1 else 500)
        + EDGE_CASE_TEXTS * 2
    )
    joined = jaccard_join(make_documents(spark, texts), width, threshold, part_bytes)
    assert collect_by_id(
        joined, "n_shingles", "component_id", "n_links"
    ) == brute_force_jaccard(texts, width, threshold)


def make_near_duplicates(seed, n_texts, n_words, edit_counts):
    """Generate copies of one text, each with a count drawn from ``edit_counts`` of words replaced from a small vocabulary."""
    rng, texts = Random(seed), []
    for _ in range(n_texts):
        words = random_text(seed, n_words).split()
        for pos in rng.sample(range(n_words), rng.choice(edit_counts)):
            words[pos] = rng.choice(["yes", "no", "maybe so", ""])
        texts.append(" ".join(words))
    return texts


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows that each join in a test sends to its tiles."""
    counts, original_forests = [], jaccard._forests
    monkeypatch.setattr(
        jaccard,
        "_forests",
        lambda tiles, *args: counts.append(tiles.count())
        or original_forests(tiles, *args),
    )
    return counts


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8)])
def test_cliques_with_borderline_neighbors_match_brute_force(spark, width, threshold):
    texts = make_near_duplicates(
        1, 200, 150, [0, 1, 1, 1, 2, 3, 5]
    ) + make_near_duplicates(2, 80, 130, [1, 2])
    texts += [
        f"{text} {random_text(seed, seed % 20)}"
        for seed, text in enumerate(texts[:2] * 40, 100)
    ] + texts[:20]
    joined = jaccard_join(
        make_documents(spark, texts), width, threshold, part_bytes=30_000
    )
    assert collect_by_id(
        joined, "n_shingles", "component_id", "n_links"
    ) == brute_force_jaccard(texts, width, threshold)


def test_links_dense_cluster_and_templated_texts_with_linear_work(spark, tile_rows):
    templated_texts = [
        f"{random_text(4, 30)} number{serial} {random_text(5, 30)}"
        for serial in range(2000)
    ]
    joined = jaccard_join(
        make_documents(
            spark, make_near_duplicates(3, 3000, 300, [2]) + templated_texts
        ),
        part_bytes=100_000,
    )
    assert (
        collect_by_id(joined, "component_id", "n_links")
        == [(0, 2999)] * 3000 + [(3000, 1999)] * 2000
    )
    assert tile_rows[0] < 5000


def test_similar_documents_query_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    actual = collect_by_id(
        queries.similar_documents(spark, str(data_dir)),
        "n_shingles",
        "component_id",
        "n_links",
    )
    assert actual == brute_force_jaccard(
        read_column(data_dir, "documents", "text"), 3, 0.9
    )


def test_drop_near_duplicates_keeps_one_document_per_component(spark):
    nine_words = "a b c d e f g h i"
    ten_words = "A b c d e f g h i j"
    rows = [
        (None, nine_words),
        (7, ten_words),
        (5, nine_words),
        (5, nine_words),
        (6, f"{ten_words} k l"),
        (8, "É"),
        (9, "é"),
        (10, ""),
        (11, ""),
    ]
    deduplicated = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), 1, 0.9
    )
    assert collect_by_id(deduplicated, "doc_id") == [5, 6, 8, 9, 10, 11]


def test_index_probe_applies_position_and_length_filters():
    sizes = np.array([50, 90, 90, 100, 100, 100])
    positions = np.array([0, 5, 6, 11, 12, 0])
    prefixes = Prefixes(
        np.arange(7), np.zeros(6, np.int64), positions, np.ones(6, bool)
    )
    assert SkippingIndex(prefixes, sizes, np.ones(6, bool), Fraction(4, 5)).candidates(
        5
    ).tolist() == [1, 3]


def test_derives_near_duplicate_overlaps_from_one_comparison(monkeypatch):
    rng, leaders = Random(1), []
    token_sets = [
        set(rng.sample(range(100), 95)) | {rng.randrange(100, 110)} for _ in range(30)
    ]
    encoded_sets = EncodedSets(
        np.concatenate([list(tokens) for tokens in token_sets]),
        lengths_to_bounds(list(map(len, token_sets))),
    )
    original_compare = encoded_sets.compare
    monkeypatch.setattr(
        encoded_sets,
        "compare",
        lambda leader, others: leaders.append(leader)
        or original_compare(leader, others),
    )
    results = list(
        verify_candidates(
            encoded_sets, {probe: np.arange(probe) for probe in range(30)}
        )
    )
    assert leaders == [29] and len(results) == 29
    for probe, candidates, overlaps in results:
        assert overlaps.tolist() == [
            len(token_sets[probe] & token_sets[candidate]) for candidate in candidates
        ]
