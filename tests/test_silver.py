import json

import pytest

from rungwise.plans.silver import calendar, counters, frames, ladder, pro
from rungwise.sources import feeds
from tests.building import (
    utc_timestamp,
    make_balance_report,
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


def test_latest_record_is_chosen_by_timestamp_then_file_then_position():
    def make_season(season_id, number):
        return {"battlenetId": season_id, "region": "EU", "number": number}

    documents_df = make_documents(
        make_delivery(
            feeds.SEASONS,
            [make_season(1, 10), make_season(2, 10), make_season(4, 10)],
            noon(0),
            "z",
        ),
        make_delivery(
            feeds.SEASONS, [make_season(1, None), make_season(2, 20)], noon(1), "a"
        ),
        make_delivery(
            feeds.SEASONS,
            [make_season(2, 30), make_season(3, 30), make_season(3, 40)],
            noon(1),
            "b",
        ),
        make_delivery(feeds.PATCHES, [make_season(5, 50)]),
    )
    actual = sorted_rows(
        calendar.dim_season(documents_df), "season_bnet_id", "season_number"
    )
    assert actual == [(1, None), (2, 30), (3, 40), (4, 10)]


def test_malformed_payload_yields_no_rows_even_if_partially_parsable():
    page = json.dumps([team(1), team(2)])
    # Synthetic malformed payloads.
    payloads = [
        None,
        "null",
        '"error"',
        json.dumps(team(3)),
        page[:-9],
        page + "}",
        page.replace('"', "'"),
    ]
    assert ladder.fct_ladder_team_snapshot(
        make_documents(*(make_delivery(feeds.TEAMS, p) for p in payloads))
    ).isEmpty()


def test_unparsable_value_becomes_null_without_affecting_other_fields():
    ratings = {1: "4200", 2: "n/a", 3: 1.5, 4: True, 5: 2**40, 6: [1]}
    page = [team(team_id, rating=rating) for team_id, rating in ratings.items()] + [
        team("7", members=5),
        9,
    ]
    snapshots_df = ladder.fct_ladder_team_snapshot(
        make_documents(make_delivery(feeds.TEAMS, page))
    )
    assert sorted_rows(snapshots_df, "team_id", "rating", "character_id") == [
        (None, None, None),
        (1, 4200, 1),
        *((team_id, None, 1) for team_id in range(2, 7)),
        (7, 4000, None),
    ]


@pytest.fixture(params=[("UTC", "true"), ("Asia/Kathmandu", "false")])
def any_session(request, settings):
    settings(
        dict(
            zip(
                ["spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys"],
                request.param,
            )
        )
    )


def build_snapshot_rows(*pages: str, columns=("rating", "wins")):
    documents_df = make_documents(*(make_delivery(feeds.TEAMS, page) for page in pages))
    return sorted_rows(
        ladder.fct_ladder_team_snapshot(documents_df), "team_id", *columns
    )


def test_values_with_mismatched_json_type_become_null(any_session):
    pages = [
        '[{"id":1,"region":{"a":1}}]',
        '[{"id":2,"legacyUid":7.1}]',
        '[{"id":3,"region":true,"legacyUid":"7.1"}]',
    ]
    pages += [
        r' [{"id" : 4, "region" : "[\"E\\:\u00e9", "members": "[{\"proId\": 1}]"}, "{\"id\": 5}"]'
    ]
    assert build_snapshot_rows(*pages, columns=("region", "race", "pro_id")) == [
        (None, None, None, None),
        (1, None, None, None),
        (2, None, None, None),
        (3, None, "TERRAN", None),
        (4, '["E\\:é', None, None),
    ]
    assert build_snapshot_rows('[{"id":1,"rating":4200.0,"wins":1e2}]') == [
        (1, None, None)
    ]
    patch_records = [
        {"patch": {"id": n, "versus": flag}}
        for n, flag in enumerate([True, False, 1, "yes", "true"])
    ]
    patches_df = calendar.dim_patch(
        make_documents(make_delivery(feeds.PATCHES, patch_records))
    )
    assert sorted_rows(patches_df, "patch_id", "is_versus") == [
        (0, True),
        (1, False),
        (2, None),
        (3, None),
        (4, None),
    ]


def test_timestamps_must_be_iso_8601_and_default_to_utc(any_session):
    valid = [
        "2025-04-01T12:00:00Z",
        "2025-04-01T14:00:00.000+02:00",
        "2025-04-01T12:00",
        "2025-04-01 09:00:00-0300",
    ]
    invalid = [
        2025,
        "2025",
        "12:30",
        "now",
        "2025-04",
        "2025-02-30T00:00:00Z",
        "2025-04-01T12:00:00 CET",
    ]
    releases = [
        {"patch": {"id": n}, "releases": {"EU": value}}
        for n, value in enumerate(valid + invalid)
    ]
    actual = sorted_rows(
        calendar.dim_patch(make_documents(make_delivery(feeds.PATCHES, releases))),
        "patch_id",
        "release_eu",
    )
    assert actual == list(enumerate([noon(0)] * len(valid) + [None] * len(invalid)))
    matches = [
        make_pro_match(n, date=value, offline="no")
        for n, value in enumerate(["2025-04-01", 2025, "2025", "2025-04"])
    ]
    side_a_df = pro.fct_pro_match(
        make_documents(make_delivery(feeds.PRO_MATCHES, matches))
    ).filter("side = 'a'")
    assert sorted_rows(side_a_df, "match_date", "offline") == [(None, None)] * 3 + [
        (day(0), None)
    ]


def test_quoted_numbers_are_parsed_in_page_with_duplicate_json_key(any_session):
    assert build_snapshot_rows(
        '[{"id":1,"rating":"4200"},{"id":"2","note":1,"note":2}]'
    ) == [(1, 4200, None), (2, None, None)]


def test_page_with_trailing_content_is_rejected():
    # Synthetic malformed payloads.
    assert (
        build_snapshot_rows(
            '[{"id":1}],"x":2',
            '[{"id":1}],"complete":true} junk',
            '[]},"body":{"a":[{"id":1}]',
        )
        == []
    )


def test_character_history_starts_new_version_on_each_attribute_change():
    schema = "character_id INT, snapshot_date DATE, team_id INT, character_name STRING, pro_id INT, pro_nickname STRING"
    rows = [
        (0, 1, None),
        (2, 1, None),
        (3, 1, "Ann"),
        (3, None, "Zed"),
        (9, 2, "Ann"),
        (10, 1, "ann"),
        (11, 1, "Ann"),
    ]
    snapshots_df = table(
        schema,
        [(7, day(offset), team_id, name, None, None) for offset, team_id, name in rows],
    )
    history_df = ladder.character_history(snapshots_df)
    assert sorted_rows(
        history_df, "version_no", "name", "valid_from", "valid_to", "last_seen"
    ) == [
        (1, None, day(0), day(3), day(2)),
        (2, "Ann", day(3), day(10), day(9)),
        (3, "ann", day(10), day(11), day(10)),
        (4, "Ann", day(11), None, day(11)),
    ]


def test_duplicate_json_key_uses_last_value():
    pages = ['[{"id": 1, "id": 2}]', '[{"id": 3, "id": 4, "wins": "n/a"}]']
    documents_df = make_documents(*(make_delivery(feeds.TEAMS, page) for page in pages))
    assert sorted_rows(ladder.fct_ladder_team_snapshot(documents_df), "team_id") == [
        (2,),
        (4,),
    ]


def test_games_delta_handles_gaps_reruns_and_counter_resets():
    daily_wins = [(0, 10), (1, 99), (1, 12), (9, 20), (10, 3)]
    documents_df = make_documents(
        *(
            make_delivery(feeds.TEAMS, [team(1, wins)], noon(offset))
            for offset, wins in daily_wins
        )
    )
    actual = sorted_rows(
        ladder.fct_ladder_team_snapshot(documents_df), "snapshot_date", "games_delta"
    )
    assert actual == [(day(0), 10), (day(1), 2), (day(9), 8), (day(10), 3)]


def test_character_pro_id_is_cleared_when_latest_snapshot_has_none():
    pro_members = [{"character": {"id": 1}, "proId": 5}]
    documents_df = make_documents(
        make_delivery(feeds.TEAMS, [team(1, members=pro_members)], noon(0)),
        make_delivery(feeds.TEAMS, [team(1, members=pro_members), team(2)], noon(3)),
    )
    characters_df = ladder.dim_character(ladder.fct_ladder_team_snapshot(documents_df))
    assert sorted_rows(characters_df, "pro_id", "first_seen", "last_seen") == [
        (None, day(0), day(3))
    ]


def test_newer_report_updates_frames_and_retains_omitted_ones():
    documents_df = make_documents(
        make_balance_report([(7, 1, 2), (None, 5, 10)], noon(0)),
        make_balance_report([(7, 45, 90)], noon(1)),
    )
    actual = sorted_rows(
        frames.fct_balance_frame(documents_df),
        "frame_number",
        "race",
        "versus_race",
        "wins",
        "games",
    )
    assert actual == [
        (None, "PROTOSS", "TERRAN", 5, 10),
        (7, "PROTOSS", "TERRAN", 45, 90),
    ]


def test_ids_resolve_only_within_same_report():
    films = {
        "2": {"mapId": 3, "mapStatsFilmSpecId": 2},
        "3": {"mapId": 3, "mapStatsFilmSpecId": 8},
    }
    report = {
        "frames": [
            {"mapStatsFilmId": film_id, "number": film_id}
            for film_id in (1, 2, 3, None)
        ],
        "films": films,
        "specs": {"8": {"race": "T"}},
    }
    documents_df = make_documents(
        make_delivery(feeds.BALANCE_REPORTS, report), make_balance_report([])
    )
    actual = sorted_rows(
        frames.fct_balance_frame(documents_df),
        "frame_number",
        "map_id",
        "map_name",
        "race",
    )
    assert actual == [(3, 3, None, None)]


def test_latest_activity_per_hour_is_kept_even_if_null():
    def make_activity(time, games):
        counts = {
            "35": {"regionGamesPlayed": {"EU": games}},
            "current": {"raceTeamCount": {"ZERG": 1}},
        }
        return make_delivery(
            feeds.ACTIVITY, counts, utc_timestamp(f"2025-04-01T{time}")
        )

    snapshots_df = counters.fct_activity_snapshot(
        make_documents(
            make_activity("07:00", 1),
            make_activity("07:59", None),
            make_activity("08:00", 3),
        )
    )
    actual = sorted_rows(snapshots_df, "snapshot_ts", "games_played")
    assert actual == [
        (utc_timestamp("2025-04-01T07:59"), None),
        (utc_timestamp("2025-04-01T08:00"), 3),
    ]


def test_unknown_tiers_are_kept_as_separate_rows():
    bounds = {"EU": {"5": {"0": [10, 20], "all": [1], "top": None}, "9": {"0": [0, 0]}}}
    thresholds_df = counters.fct_tier_threshold_snapshot(
        make_documents(make_delivery(feeds.TIER_THRESHOLDS, bounds))
    )
    assert sorted_rows(thresholds_df, "league", "tier", "mmr_min", "mmr_max") == [
        (None, 0, 0, 0),
        ("MASTER", None, None, None),
        ("MASTER", None, 1, None),
        ("MASTER", 0, 10, 20),
    ]


def test_division_counts_are_zero_for_empty_list_and_null_for_missing_list():
    divisions = [{"member_count": 100}, {"member_count": None}, {"member_count": "40"}]
    league = {
        "tier": [{"id": 0, "division": divisions}, {"id": 1, "division": []}, {"id": 2}]
    }
    composition_df = counters.fct_league_composition(
        make_documents(make_delivery(feeds.OFFICIAL_LEAGUE, league))
    )
    actual = sorted_rows(composition_df, "tier", "division_count", "player_count")
    assert actual == [(0, 3, 140), (1, 0, 0), (2, None, None)]


def test_correction_can_change_pro_match_to_draw_or_remove_it():
    documents_df = make_documents(
        make_delivery(
            feeds.PRO_MATCHES, [make_pro_match(1), make_pro_match(2)], noon(0)
        ),
        make_delivery(
            feeds.PRO_MATCHES,
            [make_pro_match(1, (1, 1), "pz"), make_pro_match(2, races="RT")],
            noon(1),
        ),
    )
    actual = sorted_rows(
        pro.fct_pro_match(documents_df),
        "match_id",
        "side",
        "player_id",
        "race",
        "period_id",
        "is_win",
    )
    assert actual == [(1, "a", 1, "P", 7, False), (1, "b", 2, "Z", 7, False)]


def test_nickname_links_to_latest_player_with_matching_tag():
    characters_df = table(
        "character_id BIGINT, pro_id BIGINT, pro_nickname STRING",
        [
            (1, 10, "Élan"),
            (2, 10, "Élan"),
            (3, 11, "Elan"),
            (4, 12, None),
            (5, None, "Élan"),
        ],
    )
    ratings_df = table(
        "period_id INT, player_id BIGINT, player_tag STRING",
        [(1, 99, "élan"), (2, 50, "ÉLAN"), (None, 70, "Élan"), (2, 60, None)],
    )
    actual = sorted_rows(
        pro.dim_pro_player(characters_df, ratings_df), "pro_id", "rated_player_id"
    )
    assert actual == [(10, 50), (11, None), (12, None)]
