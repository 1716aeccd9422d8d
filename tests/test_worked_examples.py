"""Tests with small inputs and hand-computed expected results, mostly covering boundary conditions."""

import pytest
from pytest import approx

from rungwise.plans.gold import patches
from rungwise.plans.insights import balance, engagement, pros, standings
from rungwise.plans.opponents import lookup, ratings
from rungwise.plans.serving import datasets, views
from rungwise.plans.silver import calendar, counters, pro
from rungwise.sources import feeds
from rungwise.sources.archive import SCHEMAS
from tests.building import (
    utc_timestamp,
    day,
    make_delivery,
    make_documents,
    make_fetch,
    make_fetches,
    noon,
    make_pro_match,
    make_participant,
    table,
)
from tests.comparing import sorted_rows

pytestmark = pytest.mark.usefixtures("spark")

DIMENSION_SCHEMA = "season_bnet_id INT, region STRING, league STRING, matchup STRING"
STUDY_SCHEMA = """version STRING, release_ts TIMESTAMP, matchup STRING, winrate_delta DOUBLE, delta_significant BOOLEAN,
    games_pre BIGINT, games_post BIGINT"""
SNAPSHOT_SCHEMA = """team_id BIGINT, snapshot_date DATE, ingest_ts TIMESTAMP, season_bnet_id INT, region STRING, league STRING,
    tier INT, race STRING, rating INT, wins INT, losses INT, games_delta INT, character_id BIGINT,
    character_name STRING, pro_id BIGINT, pro_nickname STRING"""


def make_snapshot_row(team_id, offset=0, **overrides):
    defaults = {
        "season_bnet_id": 1,
        "region": "EU",
        "league": "MASTER",
        "tier": 0,
        "race": "ZERG",
        "games_delta": 1,
    }
    time_fields = {"snapshot_date": day(offset), "ingest_ts": noon(offset)}
    return (
        {"team_id": team_id, "character_id": team_id}
        | time_fields
        | defaults
        | overrides
    )


def make_snapshots(*rows):
    return table(SNAPSHOT_SCHEMA, list(rows))


def make_pro_matches(*records):
    return pro.fct_pro_match(
        make_documents(make_delivery(feeds.PRO_MATCHES, list(records)))
    )


def test_latest_patch_record_overwrites_all_fields_and_releases_include_only_balance_patches():
    def make_patch(patch_id, versus, **releases):
        return {
            "patch": {"id": patch_id, "version": "5.0", "versus": versus},
            "releases": releases,
        }

    early_ts = noon(0).isoformat()
    late_ts = noon(1).isoformat()
    documents_df = make_documents(
        make_delivery(
            feeds.PATCHES,
            [
                make_patch(1, True, US=early_ts),
                make_patch(2, True, EU=early_ts),
                make_patch(3, True, KR=early_ts),
            ],
        ),
        make_delivery(
            feeds.PATCHES,
            [
                make_patch(1, True, EU=late_ts, CN=late_ts),
                make_patch(2, False, EU=early_ts),
            ],
            noon(1),
        ),
    )
    patches_df = calendar.dim_patch(documents_df)
    assert sorted_rows(patches_df, "patch_id", "is_versus", "release_us") == [
        (1, True, None),
        (2, False, None),
        (3, True, None),
    ]
    assert sorted_rows(patches.patch_releases(patches_df)) == [
        (1, "5.0", "EU", noon(1)),
        (3, "5.0", "KR", noon(0)),
    ]


def test_player_base_deduplicates_by_utc_date_and_averages_growth_over_gaps():
    counts = {
        "2025-04-01T00:00": 90,
        "2025-04-01T23:59": 100,
        "2025-04-02T00:00": None,
        "2025-04-05T12:00": 200,
    }
    records = {
        ts: {"season": 1, "playerCount": n, "highActivityPlayerCount": 50}
        for ts, n in counts.items()
    }
    documents_df = make_documents(
        *(
            make_delivery(feeds.PLAYER_BASE, [record], utc_timestamp(ts))
            for ts, record in records.items()
        )
    )
    player_base_df = counters.fct_player_base(documents_df)
    assert sorted_rows(player_base_df, "snapshot_date", "player_count") == [
        (day(0), 100),
        (day(1), None),
        (day(4), 200),
    ]
    assert sorted_rows(engagement.player_base_trend(player_base_df)) == [
        (day(0), 1, 100, None, 0.5),
        (day(4), 1, 200, 25.0, 0.25),
    ]


def test_pro_rating_deduplicates_by_player_and_requested_period():
    def make_page(period, rating, offset):
        record = {"player": {"id": 1, "race": "z"}, "rating": rating}
        return make_delivery(feeds.PRO_RATINGS, [record], noon(offset), period=period)

    ratings_df = pro.fct_pro_rating(
        make_documents(
            make_page(7, 1.0, 0),
            make_page(7, "1.25", 1),
            make_page(8, 2, 0),
            make_page(9, "NaN", 0),
        )
    )
    assert sorted_rows(ratings_df, "period_id", "race", "rating") == [
        (7, "Z", 1.25),
        (8, "Z", 2.0),
        (9, "Z", None),
    ]


def test_all_region_rollup_sums_games_and_latest_season_is_current():
    counts = [
        (2, "EU", "PvT", 9, 10),
        (2, "US", "PvT", 21, 90),
        (2, "US", "TvP", 69, 90),
        (1, "KR", "ZvP", 0, 0),
    ]
    rows = [(season, region, "MASTER", *rest) for season, region, *rest in counts]
    serving_df = datasets.serve_profile(
        table(f"{DIMENSION_SCHEMA}, wins BIGINT, games BIGINT", rows)
    )
    assert sorted_rows(serving_df, "season_bnet_id", "region", "winrate", "games") == [
        (1, "ALL", None, 0),
        (1, "KR", None, 0),
        (2, "ALL", 0.3, 100),
        (2, "EU", 0.9, 10),
        (2, "US", 21 / 90, 90),
    ]
    assert sorted_rows(views.list_seasons(serving_df)) == [(1, 2, False), (2, 1, True)]


def test_season_delta_is_computed_before_rounding():
    schema = f"""{DIMENSION_SCHEMA}, winrate_prev DOUBLE, winrate_cur DOUBLE, winrate_delta DOUBLE, delta_significant BOOLEAN,
        patches_in_season STRING, games_prev BIGINT, games_cur BIGINT"""
    winrate_fields = {
        "winrate_prev": 0.5004,
        "winrate_cur": 0.5016,
        "winrate_delta": 0.0012,
    }
    serving_df = datasets.serve_season_delta(
        table(
            schema,
            [winrate_fields | {"matchup": matchup} for matchup in ("PvT", "TvP")],
        )
    )
    assert sorted_rows(
        serving_df, "winrate_prev_pct", "winrate_cur_pct", "delta_pct"
    ) == [(50.0, 50.2, 0.1)]


def test_patch_events_require_100_games_pre_and_post_and_matrix_uses_latest_release_per_version():
    study_rows = [
        ("b", noon(0), "PvT", 0.01, False, 100, 100),
        ("b", noon(0), "TvZ", 0.02, False, 100, 100),
        ("c", noon(1), "PvT", 0.03, True, 99, 500),
        ("a", noon(2), "PvT", 0.04, True, 100, 100),
        ("b", noon(3), "PvT", -0.05, True, 100, 100),
    ]
    serving_df = datasets.serve_patch_event(table(STUDY_SCHEMA, study_rows))
    assert sorted_rows(serving_df, "release_order", "delta_pct") == [
        (1, 1.0),
        (1, 2.0),
        (2, 4.0),
        (3, -5.0),
    ]
    matrix_rows = sorted_rows(
        views.patch_impact_matrix(serving_df),
        "position",
        "version",
        "pvt_delta_pct",
        "tvz_delta_pct",
    )
    assert matrix_rows == [(1, "b", -5.0, 2.0), (2, "a", 4.0, None)]


def test_game_length_series_numbers_points_by_minute_within_each_series():
    points = [
        (1, "EU", "MASTER", matchup, minute, 0.5)
        for matchup, minute in (("PvT", 10), ("PvT", 9), ("TvZ", 30))
    ]
    series_df = views.game_length_series(
        table(f"{DIMENSION_SCHEMA}, minute_bucket INT, winrate DOUBLE", points)
    )
    assert sorted_rows(series_df, "minute_bucket", "position", "points") == [
        (9, 1, 2),
        (10, 2, 2),
        (30, 1, 1),
    ]


def test_rating_history_window_includes_start_and_excludes_end():
    start, end = (int(noon(offset).timestamp()) for offset in (0, 90))
    series = (
        [start - 1, start, start + 5, end, end - 86400, end - 9],
        [1, 2, None, 4, 5],
    )
    histories_df = table(
        SCHEMAS["rating_histories"],
        [(uid, noon(91), *series) for uid in ("wanted", "other")],
    )
    points_df = ratings.rating_history(
        histories_df, table("legacy_uid STRING", [("wanted",)] * 2), noon(90)
    )
    assert sorted_rows(points_df) == [
        ("wanted", 2, noon(0), 2),
        ("wanted", 5, noon(89), 5),
    ]


def test_lookup_excludes_match_reassigned_to_another_player_by_later_fetch():
    corrected_fetch = make_fetch(
        1, make_participant(4), make_participant(2), fetched=noon(2)
    )
    matches_df = make_fetches(
        make_fetch(1, make_participant(1), make_participant(2)),
        corrected_fetch,
        make_fetch(2, make_participant(1), make_participant(3)),
    )
    profiles_df, histories_df = (
        table(SCHEMAS[name], []) for name in ("ladder_characters", "rating_histories")
    )
    page = lookup.lookup_opponent_page(
        lookup.PageRequest(noon(5), character_ids=[1, 1, 99]),
        profiles_df,
        matches_df,
        histories_df,
    )
    assert sorted_rows(
        lookup.flatten_page(page), "character_id", "opponent_uid", "race_wins", "points"
    ) == [(1, "3.1", 1, 0)]


def test_patch_released_at_season_start_joins_to_that_seasons_ladder_delta():
    study_df = table(
        STUDY_SCHEMA,
        [
            (version, noon(offset), "PvT", 0.1, True, 9, 9)
            for version, offset in (("a", 10), ("b", 20))
        ],
    )
    season_rows = [
        (1, "EU", noon(0), noon(10)),
        (2, "EU", noon(10), noon(20)),
        (3, "US", noon(0), noon(30)),
    ]
    seasons_df = table(
        "season_bnet_id INT, region STRING, start_ts TIMESTAMP, end_ts TIMESTAMP",
        season_rows,
    )
    winrates = [
        (1, "ALL", "MASTER", 0.5),
        (2, "ALL", "MASTER", 0.75),
        (2, "EU", "MASTER", 1),
        (2, "ALL", "DIAMOND", 0.5),
    ]
    profile_df = table(
        f"{DIMENSION_SCHEMA}, winrate DOUBLE",
        [(*key, "PvT", winrate) for *key, winrate in winrates],
    )
    impact_df = balance.patch_impact_by_skill(study_df, seasons_df, profile_df)
    actual = sorted_rows(
        impact_df, "version", "season_bnet_id", "master_delta", "diamond_delta"
    )
    assert actual == [("a", 2, 0.25, None), ("b", None, None, None)]


def test_zero_delta_counts_as_neither_increase_nor_decrease():
    schema = f"{DIMENSION_SCHEMA}, winrate_delta DOUBLE, delta_significant BOOLEAN, patches_in_season STRING"
    deltas = [
        (0.1, True, "a"),
        (0.2, None, None),
        (0.0, False, "a"),
        (-0.3, True, None),
        (None, None, "a"),
    ]
    agreement_df = balance.season_shift_agreement(
        table(schema, [(2, "EU", "MASTER", "PvT", *row) for row in deltas])
    )
    assert sorted_rows(agreement_df) == [(2, "PvT", 4, 2, 1, 1, 1, -0.3, 0.2, 2)]


def test_season_delta_separates_map_rotation_from_change_on_retained_maps():
    # Map 1 stays in the pool and its win rate rises from 50% to 60%. Map 2 (30%) is replaced by map 3 (70%).
    map_stats = [(1, 1, 50, 0.4), (1, 2, 30, 0.4), (2, 1, 60, 0.65), (2, 3, 70, 0.65)]
    rows = [
        (season, "EU", "MASTER", "PvT", map_id, wins, 100, 0.5, pool_winrate)
        for season, map_id, wins, pool_winrate in map_stats
    ]
    schema = f"{DIMENSION_SCHEMA}, map_id INT, wins BIGINT, games BIGINT, games_share DOUBLE, pool_winrate DOUBLE"
    (decomposition,) = sorted_rows(balance.season_delta_by_cause(table(schema, rows)))
    assert decomposition[4:] == approx((1, 0.25, 0.05, 0.2))


def test_pro_balance_normalizes_matchup_order_and_does_not_count_draws_as_wins():
    results = [
        ("TP", (0, 1)),
        ("PT", (2, 0)),
        ("TP", (2, 0)),
        ("PT", (1, 1)),
        ("PP", (1, 0)),
    ]
    records = (
        make_pro_match(n, score, races, offline=n > 0)
        for n, (races, score) in enumerate(results)
    )
    balance_df = balance.pro_balance_by_period(make_pro_matches(*records))
    assert sorted_rows(balance_df, "offline", "matchup", "wins", "games") == [
        (False, "PvT", 1, 1),
        (True, "PvT", 1, 3),
    ]


def test_ladder_event_study_uses_28_day_windows_with_release_day_in_post_window():
    releases_df = table(
        "version STRING, region STRING, release_ts TIMESTAMP",
        [("a", "EU", noon(0))] * 2,
    )
    games = [(-29, True), (-28, True), (-1, False), (0, True), (27, True), (28, False)]
    matches_df = table(
        "match_ts TIMESTAMP, won BOOLEAN, matchup STRING",
        [(noon(offset), won, "PvT") for offset, won in games],
    )
    study_df = balance.ladder_patch_event_study(releases_df, matches_df)
    assert sorted_rows(
        study_df, "games_pre", "winrate_pre", "games_post", "winrate_post"
    ) == [(2, 0.5, 2, 1.0)]


def test_ranking_uses_latest_snapshot_per_team_and_breaks_ties_by_id():
    snapshots_df = make_snapshots(
        make_snapshot_row(1, 0, rating=9000),
        make_snapshot_row(1, 1, rating=9000, league="PLATINUM"),
        make_snapshot_row(2, rating=None),
        make_snapshot_row(3, rating=5000, region="KR"),
        make_snapshot_row(4, rating=5000),
    )
    ranking_df = standings.season_ladder_ranking(snapshots_df)
    assert sorted_rows(ranking_df, "position", "team_id", "region_position") == [
        (1, 3, 1),
        (2, 4, 1),
        (3, 2, 2),
    ]


def test_peer_winrate_excludes_the_team_itself():
    records = [
        (1, 90, 10, "ZERG"),
        (2, 450, 450, "ZERG"),
        (3, 0, 0, "ZERG"),
        (4, 5, 5, "TERRAN"),
    ]
    snapshots_df = make_snapshots(
        *(
            make_snapshot_row(team_id, wins=wins, losses=losses, race=race)
            for team_id, wins, losses, race in records
        )
    )
    actual = sorted_rows(
        standings.team_winrate_outliers(snapshots_df),
        "team_id",
        "peer_winrate",
        "differs",
    )
    assert actual == [(1, 0.5, True), (2, 0.9, True), (4, None, None)]


def test_tier_placement_uses_latest_valid_bounds_inclusively():
    schema = """season_bnet_id INT, region STRING, league STRING, tier INT,
        snapshot_ts TIMESTAMP, mmr_min INT, mmr_max INT"""
    bounds = [(noon(1), 100, 200), (noon(2), 0, 0), (noon(4), 1, 2)]
    snapshots_df = make_snapshots(
        make_snapshot_row(0, 0, rating=150),
        *(make_snapshot_row(n, 3, rating=n) for n in (99, 100, 200, 201)),
    )
    placement_df = standings.tier_placement(
        snapshots_df, table(schema, [(1, "EU", "MASTER", 0, *row) for row in bounds])
    )
    assert [row[4:] for row in sorted_rows(placement_df)] == [
        (1, 0, 0, 0, 1),
        (4, 1, 2, 1, 0),
    ]


def test_retention_cohort_includes_inactive_new_characters():
    # Day 5 is a Sunday.
    snapshots_df = make_snapshots(
        make_snapshot_row(1, 0),
        make_snapshot_row(1, 13),
        make_snapshot_row(2, 5, games_delta=0),
        make_snapshot_row(3, 6),
    )
    assert sorted_rows(engagement.character_retention(snapshots_df)) == [
        (day(-1), 0, 2, 1, 0.5),
        (day(-1), 2, 2, 1, 0.5),
        (day(6), 0, 1, 1, 1.0),
    ]


def test_league_move_is_attributed_to_week_of_first_snapshot_in_new_league():
    leagues = {0: "DIAMOND", 1: None, 2: "GRANDMASTER", 5: "GRANDMASTER", 6: "MASTER"}
    moves_df = engagement.league_moves(
        make_snapshots(
            *(
                make_snapshot_row(1, offset, league=league)
                for offset, league in leagues.items()
            )
        )
    )
    assert sorted_rows(moves_df, "week", "comparisons", "promotions", "demotions") == [
        (day(-1), 2, 1, 0),
        (day(6), 1, 0, 1),
    ]


def test_select_matches_uses_three_day_lookback_or_backfill_start_date():
    matches_df = make_pro_matches(
        *(make_pro_match(offset, played=day(offset)) for offset in (0, 1, 6, 7, 11))
    )
    assert sorted_rows(pros.select_matches(matches_df, day(10)), "match_id") == [
        (7,),
        (11,),
    ]
    assert sorted_rows(
        pros.select_matches(matches_df, day(10), since=day(1)), "match_id"
    ) == [(1,), (6,), (7,), (11,)]


def test_pro_head_to_head_is_symmetric():
    matches_df = make_pro_matches(
        make_pro_match(1, (3, 1)),
        make_pro_match(2, (2, 2), players=(2, 1)),
        make_pro_match(3, (5, None), played=day(4)),
        make_pro_match(4, players=(1, 1)),
    )
    head_to_head_df = pros.pro_head_to_head(matches_df)
    assert sorted_rows(head_to_head_df) == [
        (1, 2, 3, 1, 0, 1, 5, 3, day(4)),
        (2, 1, 3, 0, 1, 1, 3, 5, day(4)),
    ]


def test_pro_profile_aggregates_all_characters_and_keeps_unrated_players():
    snapshots_df = make_snapshots(
        make_snapshot_row(1, 0, rating=7000),
        make_snapshot_row(1, 1, rating=6000, pro_id=10, pro_nickname="Ace"),
        make_snapshot_row(2, rating=6500, pro_id=10, pro_nickname="Ace"),
        make_snapshot_row(3, rating=5000, pro_id=11, pro_nickname="Unrated"),
    )
    rating_rows = [(1, 1, "ACE", 2.0), (2, 1, "renamed", 1.5)]
    ratings_df = table(
        "period_id INT, player_id BIGINT, player_tag STRING, rating DOUBLE", rating_rows
    )
    assert sorted_rows(
        pros.pro_player_profile(
            snapshots_df,
            ratings_df,
            make_pro_matches(make_pro_match(1), make_pro_match(2, (0, 2))),
        )
    ) == [
        (10, "Ace", 1, 2, 7000, 1.5, 2, 1, day(0)),
        (11, "Unrated", None, 1, 5000, None, 0, 0, None),
    ]
