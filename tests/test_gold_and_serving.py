import pytest

from rungwise.plans.gold import balance, patches, population
from rungwise.plans.gold import queries as gold
from rungwise.plans.serving import datasets, views
from rungwise.plans.silver.frames import fct_balance_frame
from tests.building import make_balance_report, day, make_documents, noon, table
from tests.comparing import sorted_rows

pytestmark = pytest.mark.usefixtures("spark")

DIMENSION_SCHEMA = "season_bnet_id INT, region STRING, league STRING, matchup STRING"
SEASONS_SCHEMA = (
    "season_bnet_id INT, region STRING, start_ts TIMESTAMP, end_ts TIMESTAMP"
)
RELEASES_SCHEMA = "version STRING, region STRING, release_ts TIMESTAMP"
PRO_MATCHES_SCHEMA = "match_date DATE, race STRING, versus_race STRING, is_win BOOLEAN"


def make_profile(*records):
    """Build a Diamond PvT balance profile from (season, region, wins out of 100 games) tuples."""
    rows = [
        (season, region, "DIAMOND", "PvT", wins, 100, wins / 100)
        for season, region, wins in records
    ]
    return table(f"{DIMENSION_SCHEMA}, wins BIGINT, games BIGINT, winrate DOUBLE", rows)


def make_snapshots(*records):
    """Build EU Master team snapshots from (character ID, day offset, race, games played, rating) tuples."""
    return table(
        """character_id BIGINT, team_id BIGINT, snapshot_date DATE, race STRING, games_delta INT, rating INT,
        region STRING, league STRING""",
        [
            (character_id, character_id, day(offset), *rest, "EU", "MASTER")
            for character_id, offset, *rest in records
        ],
    )


def test_null_and_very_long_durations_count_only_in_balance_profile():
    frames = fct_balance_frame(
        make_documents(
            make_balance_report([(None, 1, 2), (59, 0, 0), (60, 2, 4), (61, 3, 6)])
        )
    )
    assert sorted_rows(balance.balance_profile(frames), "matchup", "wins", "games") == [
        ("PvT", 6, 12)
    ]
    assert sorted_rows(
        balance.balance_by_game_length(frames), "game_minute", "winrate"
    ) == [(59, None), (60, 0.5)]


def test_map_shares_sum_to_one(spark, archive):
    grouped = gold.map_balance_attribution(spark, archive).groupBy(
        "season_bnet_id", "region", "league", "matchup"
    )
    shares = [
        share
        for (share,) in sorted_rows(grouped.sum("games_share"), "sum(games_share)")
        if share is not None
    ]
    assert shares and shares == pytest.approx([1] * len(shares))


def test_season_delta_skips_season_gaps_and_excludes_patch_at_season_end():
    releases = [
        ("2.0", "EU", noon(50)),
        ("1.9", "EU", noon(0)),
        ("1.10", "EU", noon(9)),
        ("1.9", "US", noon(1)),
    ]
    deltas = balance.balance_season_delta(
        make_profile(
            (64, "EU", 50),
            (65, "EU", 64),
            (67, "EU", 50),
            (64, None, 50),
            (65, None, 50),
        ),
        table(SEASONS_SCHEMA, [(65, "EU", noon(0), noon(50))]),
        table(RELEASES_SCHEMA, releases),
    )
    assert sorted_rows(
        deltas, "season_bnet_id", "delta_significant", "patches_in_season"
    ) == [(65, True, "1.9, 1.10")]


def test_event_study_counts_matches_in_every_patch_window_and_includes_draws():
    matches = [
        (day(-1), "P", "T", True),
        (day(3), "P", "T", None),
        (day(9), "P", "T", True),
        (day(9), "Z", "Z", True),
    ]
    releases = [
        ("a", "EU", noon(0)),
        ("b", "EU", noon(5)),
        ("c", "EU", noon(10)),
        ("d", "US", noon(0)),
    ]
    study = patches.patch_event_study(
        table(RELEASES_SCHEMA, releases), table(PRO_MATCHES_SCHEMA, matches)
    )
    actual = sorted_rows(study, "version", "games_pre", "games_post", "winrate_delta")
    assert actual == [("a", 1, 2, -0.5), ("b", 2, 1, 0.5)]


def test_pro_vs_ladder_gap_uses_max_winrate_across_regions():
    gap = balance.pro_vs_ladder_gap(
        table(SEASONS_SCHEMA, [(65, "EU", noon(0), noon(2))]),
        table(
            PRO_MATCHES_SCHEMA,
            [
                (day(0), "P", "T", True),
                (day(2), "P", "T", False),
                (day(1), "T", "Z", True),
            ],
        ),
        make_profile((65, "US", 48), (65, "KR", 53)),
    )
    assert sorted_rows(
        gap, "matchup", "pro_games", "gm_winrate", "diamond_winrate"
    ) == [("PvT", 1, None, 0.53)]


def test_race_migration_handles_new_players_churn_and_ties():
    snapshots = make_snapshots(
        (1, 0, "TERRAN", 3, 0),
        (2, -1, "TERRAN", 3, 0),
        (2, 1, "TERRAN", 0, 0),
        (3, -2, "TERRAN", 5, 0),
        (3, -1, "ZERG", 5, 0),
        (3, 27, "PROTOSS", 1, 0),
    )
    flow = patches.race_migration_flow(
        table(RELEASES_SCHEMA, [("1.0", "EU", noon(0))]), snapshots
    )
    assert sorted_rows(flow, "race_from", "race_to") == [
        ("NEW", "TERRAN"),
        ("TERRAN", "CHURN"),
        ("ZERG", "PROTOSS"),
    ]


def test_climb_rate_requires_ten_games_and_counts_teams_with_null_rating():
    records = [(character_id, 0, "ZERG", 5, 4000) for character_id in (1, 2, 3)]
    records += [
        (1, 5, "ZERG", 4, 5000),
        (2, 5, "ZERG", 5, 4010),
        (3, 5, "ZERG", 5, None),
    ]
    climb_rates = population.climb_rate_by_race(make_snapshots(*records))
    assert sorted_rows(climb_rates, "teams", "gain_per_30games_p50") == [(2, 30.0)]


def test_character_inactive_on_first_day_is_never_counted_as_new():
    trend = population.population_trend(
        make_snapshots((1, 0, "ZERG", 0, 0), (1, 1, "ZERG", 2, 0), (2, 1, "ZERG", 3, 0))
    )
    assert sorted_rows(trend) == [(day(1), "EU", "MASTER+", "ZERG", 2, 5, 1)]


def test_game_length_includes_small_regions_in_total_and_buckets_grandmaster_minutes():
    rows = [(1, region, "MASTER", "PvT", 7, 20, 40) for region in ("US", "EU", "KR")]
    rows += [
        (1, "EU", "GRANDMASTER", "PvT", minute, 50, 100) for minute in (35, 39, 40, 41)
    ]
    result = datasets.serve_game_length(
        table(f"{DIMENSION_SCHEMA}, game_minute INT, wins BIGINT, games BIGINT", rows)
    )
    assert sorted_rows(result, "minute_bucket", "region", "games") == [
        (7, "ALL", 120),
        (35, "ALL", 200),
        (35, "EU", 200),
        (40, "ALL", 100),
        (40, "EU", 100),
    ]


def test_heatmap_returns_full_grid_even_for_season_without_matching_cells():
    heatmap = views.winrate_heatmap(make_profile((1, "CN", 50), (2, "EU", 40)))
    assert heatmap.count() == 24
    assert sorted_rows(heatmap.filter("pvt_games IS NOT NULL")) == [
        (2, "EU", "DIAMOND", 0.4, 100, *[None] * 4)
    ]


def test_season_deltas_rank_by_significance_or_sort_column():
    changes = [(1, 9.0, None), (2, -1.0, True), (3, 1.0, True), (4, None, False)]
    deltas = table(
        f"{DIMENSION_SCHEMA}, delta_pct DOUBLE, delta_significant BOOLEAN, patches_in_season STRING",
        [
            (season, "EU", "MASTER", "PvT", delta, significant, None)
            for season, delta, significant in changes
        ],
    )

    def get_positions(**sort_options):
        ranked = views.rank_season_deltas(deltas, **sort_options).filter(
            "region_filter = 'ALL'"
        )
        return [
            position
            for _, position in sorted_rows(ranked, "season_bnet_id", "position")
        ]

    assert get_positions() == [3, 1, 1, 4]
    assert get_positions(sort="delta_pct") == [1, 3, 2, 4]
    assert get_positions(sort="delta_pct", descending=False) == [3, 1, 2, 4]
