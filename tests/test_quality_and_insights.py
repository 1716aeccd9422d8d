from datetime import timedelta

import pytest

from rungwise.plans.insights import engagement, pros
from rungwise.plans.quality import files, records
from rungwise.plans.quality.reconciliation import reconcile_population
from rungwise.sources import feeds
from tests.building import (
    utc_timestamp,
    day,
    make_delivery,
    make_documents,
    noon,
    make_pro_match,
    table,
    team,
)
from tests.comparing import sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_file_is_rejected_once_with_first_matching_reason():
    # Synthetic invalid payloads.
    reason_by_payload = {
        None: "missing",
        " null": "missing",
        "nullx": "invalid_json",
        "[{}": "invalid_json",
    }
    reason_by_payload |= {"{}": "wrong_type", '"[]"': "wrong_type", "\n[ ]": "empty"}
    deliveries = [
        make_delivery(feeds.TEAMS, payload) for payload in [*reason_by_payload, "[[]]"]
    ]
    rejected = sorted_rows(
        files.rejected_documents(make_documents(*deliveries, *deliveries)),
        "payload",
        "reason",
    )
    assert dict(rejected) == reason_by_payload and len(rejected) == len(
        reason_by_payload
    )


def test_feed_coverage_fills_date_gaps_and_deadline_is_inclusive():
    deadline = utc_timestamp("2025-04-02T04:00")
    deliveries = [
        make_delivery(feeds.TEAMS, None, noon(0)) | {"arrived_ts": deadline},
        make_delivery(feeds.TEAMS, None, noon(0))
        | {"arrived_ts": deadline + timedelta(microseconds=1)},
        make_delivery(feeds.TEAMS, None, noon(3)),
    ]
    actual = sorted_rows(
        files.feed_coverage(make_documents(*deliveries * 2)).drop("source", "endpoint")
    )
    assert actual == [
        (day(0), 2, 1, 0),
        (day(1), 0, 0, 1),
        (day(2), 0, 0, 2),
        (day(3), 1, 0, 0),
    ]


def test_each_team_record_problem_is_reported_once():
    page = [
        team("1", rating="4200"),
        team(2, "n/a", 1.5),
        team(None, race=9, leagueType=7, members=[]),
    ]
    problems_df = records.find_team_record_problems(
        make_documents(*[make_delivery(feeds.TEAMS, page)] * 2)
    )
    assert sorted_rows(problems_df, "position", "problem") == [
        (2, "unreadable_number"),
        *(
            (3, problem)
            for problem in ("no_character", "no_id", "no_race", "unknown_league")
        ),
    ]


def test_corrections_include_reverts_and_ignore_case_changes():
    versions = [
        make_pro_match(1),
        make_pro_match(1, races="pt"),
        make_pro_match(1, (None, 1), "PR"),
        make_pro_match(1),
    ]
    documents_df = make_documents(
        *(
            make_delivery(feeds.PRO_MATCHES, [version], noon(n))
            for n, version in enumerate(versions)
        )
    )
    actual = sorted_rows(records.pro_match_corrections(documents_df))
    assert actual == [
        (1, 1, noon(2), False, True, True),
        (1, 2, noon(3), False, True, True),
    ]


def test_reconciliation_tolerance_is_inclusive():
    teams = [(day(0), "EU", 1, "MASTER")] * 21 + [(day(0), "EU", 1, "DIAMOND")] * 22
    member_counts = [(day(0), "eu", 1, league, 20) for league in (4, 5, 6, 7)]
    result_df = reconcile_population(
        table(
            "snapshot_date DATE, region STRING, season_bnet_id INT, league STRING",
            teams,
        ),
        table(
            "snapshot_date DATE, region STRING, season_id INT, league_id INT, player_count INT",
            member_counts,
        ),
    )
    assert sorted_rows(result_df, "league", "passed") == [
        ("DIAMOND", False),
        ("GRANDMASTER", None),
        ("MASTER", True),
    ]


def test_top_rated_pros_does_not_fall_back_to_older_period():
    schema = (
        "period_id INT, player_id BIGINT, rating DOUBLE, player_tag STRING, race STRING"
    )
    rows = [
        (1, 1, 9.0, "", ""),
        (None, 1, 9.0, "", ""),
        (2, 1, None, "", ""),
        (2, None, 9.0, "", ""),
    ]
    assert pros.top_rated_pros(table(schema, rows)).isEmpty()
    rows += [(2, player_id, 1.0, "", "") for player_id in (5, 3, 4)]
    assert sorted_rows(
        pros.top_rated_pros(table(schema, rows), limit=2), "position", "player_id"
    ) == [(1, 3), (2, 4)]


def test_stale_activity_count_does_not_double_count_games():
    activity_df = table(
        "snapshot_ts TIMESTAMP, games_played BIGINT, season_bnet_id INT, dimension STRING, dimension_value STRING",
        [
            (noon(n), games, 1, "region", "EU")
            for n, games in enumerate([10, 15, 12, None, 20])
        ],
    )
    actual = sorted_rows(
        engagement.activity_gain(activity_df), "previous_ts", "games_gained", "share"
    )
    assert actual == [(noon(0), 5, 1.0), (noon(1), 0, None), (noon(2), 5, 1.0)]


def test_league_flows_exist_only_between_adjacent_seasons():
    final_leagues = [
        (1, "a", "DIAMOND"),
        (2, "a", "MASTER"),
        (1, "b", "MASTER"),
        (2, "c", "MASTER"),
        (4, "a", "MASTER"),
    ]
    snapshots_df = table(
        "season_bnet_id INT, legacy_uid STRING, league STRING, race STRING, snapshot_date DATE, team_id BIGINT",
        [(*row, "ZERG", day(0), 1) for row in final_leagues],
    )
    actual = sorted_rows(
        engagement.season_league_flow(snapshots_df),
        "season_bnet_id",
        "league_from",
        "league_to",
    )
    assert actual == [
        (2, "DIAMOND", "MASTER"),
        (2, "MASTER", "CHURN"),
        (2, "NEW", "MASTER"),
    ]
