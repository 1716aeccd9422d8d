"""Check that the approximate queries stay within their error bounds of the exact results."""

import math
from collections import defaultdict

import pytest

from rungwise import duckdb_sql
from rungwise.plans.insights import queries, sketches
from tests.comparing import sorted_rows, run_sql


def assert_within_rank_error(estimates, values, probabilities, rank_error):
    sorted_values = sorted(value for value in values if value is not None)
    if not sorted_values:
        assert estimates == [None] * len(probabilities)
        return
    assert estimates == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = max(1, math.floor((probability - rank_error) * len(sorted_values)))
        max_rank = min(
            len(sorted_values),
            math.ceil((probability + rank_error) * len(sorted_values) + 1),
        )
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_climb_quartiles(spark, archive):
    gains = defaultdict(list)
    for *group_key, _team, gain in sorted_rows(
        run_sql(duckdb_sql.statement("team_climbs"), archive)
    ):
        gains[tuple(group_key)].append(gain)
    actual = {
        row[:4]: row[4:]
        for row in sorted_rows(queries.approx_climb_quartiles(spark, archive))
    }
    assert actual.keys() == gains.keys()
    for group_key, (team_count, *quartiles) in actual.items():
        assert team_count == len(gains[group_key])
        assert_within_rank_error(quartiles, gains[group_key], [0.25, 0.5, 0.75], 0.01)


def test_rating_gap_quantiles(spark, archive):
    gaps = defaultdict(list)
    for _match, match_ts, matchup, _won, rating_lead in sorted_rows(
        run_sql(duckdb_sql.statement("duels"), archive)
    ):
        if match_ts is not None and rating_lead is not None:
            gaps[match_ts.date().replace(day=1), matchup].append(abs(rating_lead))
    actual = {
        row[:2]: row[2:]
        for row in sorted_rows(queries.approx_rating_gap_quantiles(spark, archive))
    }
    assert actual.keys() == gaps.keys()
    for group_key, (game_count, *quantiles) in actual.items():
        assert game_count == len(gaps[group_key])
        assert_within_rank_error(quantiles, gaps[group_key], [0.5, 0.9, 0.99], 0.005)


def test_rating_gap_quantiles_for_group_much_larger_than_sketch(spark):
    duels_df = spark.range(200_000).selectExpr(
        "now() AS match_ts", "'PvT' AS matchup", "-id AS rating_lead"
    )
    ((_, _, game_count, *quantiles),) = sorted_rows(
        sketches.approx_rating_gap_quantiles(duels_df)
    )
    assert_within_rank_error(quantiles, range(game_count), [0.5, 0.9, 0.99], 0.005)


def test_active_characters(spark, archive):
    snapshots = run_sql(duckdb_sql.statement("fct_ladder_team_snapshot"), archive)
    active_ids = defaultdict(set)
    game_counts = defaultdict(int)
    for row in sorted_rows(
        snapshots, "snapshot_date", "region", "character_id", "games_delta", "race"
    ):
        date, region, character_id, games_delta, _race = row
        if None not in row and games_delta > 0:
            for group_key in ((date, region), (date, "ALL")):
                active_ids[group_key].add(character_id)
                game_counts[group_key] += games_delta
    actual = sorted_rows(queries.approx_active_characters(spark, archive))
    assert {row[:2]: row[2] for row in actual} == game_counts
    for date, region, _games, *estimates in actual:
        for window_days, estimate in zip((1, 7, 28), estimates, strict=True):
            daily_ids = (
                ids
                for (active_date, active_region), ids in active_ids.items()
                if active_region == region
                and 0 <= (date - active_date).days < window_days
            )
            assert estimate == pytest.approx(
                len(set().union(*daily_ids)), rel=0.05, abs=2
            )


def test_active_characters_at_high_cardinality(spark):
    # 50,000 characters play on each of eight days, half of whom also played the day before.
    # This exceeds the cardinality up to which the sketch is exact.
    snapshots_df = spark.range(400_000).selectExpr(
        "date_add(DATE '2025-04-01', int(id div 50000)) AS snapshot_date",
        "id - 25000 * (id div 50000) AS character_id",
        "'EU' AS region",
        "'ZERG' AS race",
        "1 AS games_delta",
    )
    *_, last_row = sorted_rows(sketches.approx_active_characters(snapshots_df))
    assert last_row[3:] == pytest.approx((50_000, 200_000, 225_000), rel=0.05)
