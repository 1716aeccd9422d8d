"""Test the generic operators against plain Python references, using random rows with nulls, ties and key skew."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from rungwise.operators import graph, joins, ranking, reshaping, sequences
from rungwise.operators.quantiles import exact_percentiles
from tests.building import make_arrow_table, day, noon, table
from tests.comparing import assert_same_rows, sorted_rows

SKEWED_KEYS = ["hot"] * 6 + ["warm", "warm", "cold", None]


@pytest.fixture(autouse=True)
def like_a_cluster(settings):
    """Disable partition coalescing and auto-broadcast so small inputs use many partitions and shuffle joins."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def dice():
    return random.Random(7)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_latest_per_key_breaks_ties_by_later_columns_and_keeps_nulls():
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        (None, 1, None, "x"),
        (None, 1, 0, "y"),
    ]
    latest = ranking.latest_per_key(
        table("k STRING, t INT, n INT, v STRING", rows * 2), ["k"], ["t", "n"]
    )
    assert sorted_rows(latest, "k", "v") == [(None, "y"), ("a", None)]


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group(dice, k):
    rows = [
        (dice.choice(SKEWED_KEYS), value) for value in dice.sample(range(4000), 4000)
    ]
    expected = [
        (key, v, n)
        for key, values in group_by_key(rows).items()
        for n, v in enumerate(sorted(values)[:k], 1)
    ]
    actual = ranking.top_k_per_group(
        table("k STRING, v INT", rows), ["k"], ["v"], k, "n"
    )
    assert_same_rows(actual, make_arrow_table("k STRING, v INT, n INT", expected))


def test_display_sort_expr_rejects_unknown_column():
    with pytest.raises(ValueError, match="Cannot sort"):
        ranking.display_sort_expr(table("k STRING", []), "k; DROP", descending=False)


def test_row_numbers_are_consecutive_across_partitions(dice):
    rows = [
        (
            n,
            dice.choice(SKEWED_KEYS),
            dice.choice("xy"),
            dice.choice([None, 1, 5, 5, 5, n]),
        )
        for n in range(600)
    ]
    counts, expected = defaultdict(int), []
    for n, key, part, _ in sorted(
        rows, key=lambda row: (row[3] is None, -(row[3] or 0), row[0])
    ):
        counts[key] += 1
        counts[key, part] += 1
        expected.append((n, counts[key], counts[key, part]))
    numbered = sequences.with_row_numbers(
        table("n INT, k STRING, part STRING, v INT", rows),
        [F.desc_nulls_last("v"), F.asc("n")],
        {"overall": ["k"], "in_part": ["k", "part"]},
    )
    assert sorted_rows(numbered, "n", "overall", "in_part") == sorted(expected)


@pytest.mark.parametrize("steadiness", [1, 40])
def test_state_changes_are_detected_across_partitions(dice, steadiness):
    rows = [
        (dice.choice(SKEWED_KEYS), time, dice.choice([None, 2] + [1] * steadiness))
        for time in range(500)
    ]
    expected = []
    for key, history in group_by_key(
        (key, (time, value)) for key, time, value in rows
    ).items():
        changes = [
            (time, before, after)
            for (_, before), (time, after) in pairwise(history)
            if before != after
        ]
        expected += [
            (key, *change, change_no) for change_no, change in enumerate(changes, 1)
        ]
    actual = sequences.detect_state_changes(
        table("k STRING, t INT, v INT", rows + rows[:99]), ["k"], ["t"], ["v"]
    )
    assert_same_rows(
        actual.selectExpr("k", "t", "before.v AS was", "after.v AS now", "change_no"),
        make_arrow_table(
            "k STRING, t INT, was INT, now INT, change_no BIGINT", expected
        ),
    )


def test_exact_percentiles_match_numpy(dice):
    def random_value():
        return dice.choice(
            [None, 0.0, 7.5, dice.gauss(0, 50), 1 + dice.random() / 1e4, -1e-300, 1e12]
        )

    rows = [(dice.choice(SKEWED_KEYS), random_value()) for _ in range(900)] + [
        ("nulls", None),
        ("single", -3.0),
    ]
    rows += [("few", value) for value in (1.0, 2.0, 3.0, 10.0)]
    quantiles = {"p0": 0, "p25": 0.25, "p50": 0.5, "p61": 0.61, "p100": 1}
    expected = []
    for key, values in group_by_key(rows).items():
        non_null = [value for value in values if value is not None]
        expected.append(
            (
                key,
                len(values),
                *(
                    np.quantile(non_null, p) if non_null else None
                    for p in quantiles.values()
                ),
            )
        )
    actual = exact_percentiles(
        table("k STRING, v DOUBLE", rows), ["k"], "v", quantiles, "n"
    )
    assert_same_rows(actual, make_arrow_table(actual.schema.toDDL(), expected))


def test_interval_join_is_half_open_and_allows_overlaps(dice):
    points = [
        (n, dice.choice(SKEWED_KEYS), day(dice.randrange(200))) for n in range(200)
    ] + [(200, "hot", None)]
    intervals = [
        (
            n,
            dice.choice(SKEWED_KEYS),
            day(dice.randrange(200)),
            day(dice.randrange(200)),
        )
        for n in range(20)
    ]
    expected = [
        (point_id, interval_id)
        for point_id, key, point_date in points[:-1]
        for interval_id, interval_key, start, end in intervals
        if key is not None and key == interval_key and start <= point_date < end
    ]
    intervals_df = table(
        "span INT, k STRING, opens DATE, closes DATE",
        [*intervals, (20, "hot", day(0), None)],
    )
    actual = joins.interval_join(
        table("point INT, k STRING, d DATE", points),
        intervals_df,
        "d",
        "opens",
        "closes",
        ["k"],
    )
    assert sorted_rows(actual, "point", "span") == expected


def test_event_window_join_assigns_event_day_to_post_phase():
    facts = table(
        "n INT, d DATE", [(offset, day(offset)) for offset in (-29, -28, -1, 0, 27, 28)]
    )
    joined = joins.event_window_join(
        facts, table("happened DATE", [(day(0),)]), "d", "happened", 28
    )
    assert sorted_rows(joined, "n", "phase") == [
        (-28, "pre"),
        (-1, "pre"),
        (0, "post"),
        (27, "post"),
    ]


def test_as_of_join_returns_latest_value_with_unbounded_lookback(dice):
    def timestamp_at(hours):
        return noon(0) + timedelta(hours=hours)

    history = [
        (dice.choice(SKEWED_KEYS), timestamp_at(hours), hours)
        for hours in sorted(dice.sample(range(50, 300), 40))
    ]
    facts = [
        (hours, dice.choice([*SKEWED_KEYS, "unknown"]), timestamp_at(hours))
        for hours in [*range(330), 99999]
    ]
    expected = [
        (
            n,
            max(
                (
                    v
                    for k, since, v in history
                    if k is not None and k == key and since <= time
                ),
                default=None,
            ),
        )
        for n, key, time in facts
    ]
    actual = joins.as_of_join(
        table("n INT, k STRING, t TIMESTAMP", facts),
        table("k STRING, since TIMESTAMP, v INT", history),
        ["k"],
        at="t",
        since="since",
        values=["v"],
    )
    assert sorted_rows(actual, "n", "v") == expected


def test_counter_delta_handles_resets_and_nulls():
    counters = table(
        "k INT, t INT, total INT",
        [(1, *row) for row in enumerate([10, 15, 15, 3, None, 8])],
    )
    deltas = reshaping.with_counter_delta(counters, ["k"], "t", "total", "delta")
    assert [delta for _, delta in sorted_rows(deltas, "t", "delta")] == [
        10,
        5,
        0,
        3,
        None,
        8,
    ]


def test_aggregate_with_total_distinguishes_null_key_from_total_row():
    df = table("k STRING, v INT", [("a", 1), (None, 2)])
    totals = reshaping.aggregate_with_total(df, ["k"], "k", "ALL", ["sum(v) AS v"])
    assert sorted_rows(totals) == [(None, 2), ("ALL", 3), ("a", 1)]


def test_connected_components_on_long_chain_star_and_random_edges(dice):
    ids = dice.sample(range(-(10**12), 10**12), 500)
    edges = list(pairwise(ids[:200])) + [(ids[200], leaf) for leaf in ids[201:350]]
    edges += [(dice.choice(ids[350:]), dice.choice(ids[350:])) for _ in range(90)] + [
        (ids[1], ids[0]),
        (5, 5),
    ]
    neighbours = group_by_key(
        pair for a, b in edges if a != b for pair in ((a, b), (b, a))
    )
    expected = []
    for vertex in neighbours:
        component = [vertex]
        for member in component:
            component += set(neighbours[member]) - set(component)
        expected.append(
            (vertex, min(component), len(component), len(set(neighbours[vertex])))
        )
    actual = graph.connected_components(table("src BIGINT, dst BIGINT", edges))
    assert sorted_rows(
        actual, "vertex", "component", "component_size", "degree"
    ) == sorted(expected)


def test_find_nearest_targets_follows_directed_edges_to_any_depth():
    chain = [(vertex + 1, vertex) for vertex in range(100, 120)]
    # Vertex 5 is equidistant from targets 1 and 100; 7 and 8 form a cycle with no path to a target.
    edges = table(
        "src BIGINT, dst BIGINT",
        [*chain, (5, 1), (5, 100), (6, 5), (6, 100), (1, 7), (7, 8), (8, 7)],
    )
    actual = graph.find_nearest_targets(
        edges, table("vertex BIGINT", [(1,), (100,), (100,)])
    )
    assert sorted_rows(actual) == [
        (1, 0, 1),
        (5, 1, 1),
        (6, 1, 100),
        (7, None, None),
        (8, None, None),
    ] + [(100 + hops, hops, 100) for hops in range(21)]
