import pytest

from rungwise.plans.opponents import page, ratings, records, search
from rungwise.sources.archive import SCHEMAS
from tests.building import (
    utc_timestamp,
    make_fetch,
    make_fetches,
    noon,
    make_participant,
    table,
)
from tests.comparing import sorted_rows

pytestmark = pytest.mark.usefixtures("spark")

AS_OF = utc_timestamp("2025-05-01")


def make_history(uid, *points, fetched_ts=noon(0)):
    """Build a rating history row from (days before ``AS_OF``, rating) points."""
    epoch_seconds = [int(AS_OF.timestamp() - days * 86400) for days, _ in points]
    return uid, fetched_ts, epoch_seconds, [rating for _, rating in points]


def make_histories(*rows):
    return table(SCHEMAS["rating_histories"], list(rows))


@pytest.fixture
def inputs():
    """Return matches and rating histories where player 1 faces a Zerg twice, a Protoss, and a Zerg with no history."""
    opponents = [
        make_participant(2, race=3),
        make_participant(2, race=3),
        make_participant(3, race=2),
        make_participant(4, race=3, rating=1234),
    ]
    return (
        make_fetches(
            *(
                make_fetch(n, make_participant(1), opponent)
                for n, opponent in enumerate(opponents)
            )
        ),
        make_histories(
            make_history("1.1", (9, 100), (1, 90)),
            make_history("2.3", (60, 0), (9, 200), (1, 230)),
            make_history("3.2", (9, 300), (1, 301)),
        ),
    )


def test_recent_matches_deduplicates_to_latest_fetch_before_ranked_filter():
    fetches = make_fetches(
        make_fetch(1, make_participant(1), make_participant(2), fetched=noon(1)),
        make_fetch(
            1, make_participant(1), make_participant(2), fetched=noon(2), kind="CUSTOM"
        ),
        make_fetch(
            2, make_participant(1, None), make_participant(None), fetched=noon(1)
        ),
        make_fetch(
            2, make_participant(1, "LOSS"), make_participant(None), fetched=noon(2)
        ),
    )
    assert sorted_rows(
        records.recent_matches(fetches), "character_id", "match_id", "decision"
    ) == [(1, 2, "LOSS")]


def test_recent_match_limit_applies_before_invalid_matches_are_dropped():
    matches = make_fetches(
        make_fetch(1, make_participant(1), make_participant(2), played=None),
        make_fetch(2, make_participant(1), make_participant(None)),
        make_fetch(3, make_participant(1), make_participant(1)),
        make_fetch(4, make_participant(1), make_participant(2, race=0)),
        make_fetch(5, make_participant(1), make_participant(2), make_participant(3)),
    )
    pairs = records.pair_opponents(records.recent_matches(matches, limit=4)).filter(
        "character_id = 1"
    )
    assert sorted_rows(pairs, "match_id", "recency") == [(2, 4)]


def test_opponent_attributes_come_from_latest_match():
    matches = make_fetches(
        make_fetch(
            1, make_participant(1, "WIN"), make_participant(2, name="Old#1", pro="Star")
        ),
        make_fetch(2, make_participant(1, "TIE"), make_participant(2, name="")),
        make_fetch(
            3,
            make_participant(1, "LOSS"),
            make_participant(2, race=2, name=" New #1#2"),
        ),
    )
    actual = records.build_opponent_lists(matches).filter("character_id = 1")
    assert sorted_rows(
        actual,
        "opponent_uid",
        "name",
        "battle_tag",
        "pro_nickname",
        "faced",
        "wins",
        "losses",
    ) == [
        ("2.1", "?", "", None, 2, 1, 0),
        ("2.2", " New ", "", None, 1, 0, 1),
    ]


def test_main_team_breaks_ties_by_most_recent_match():
    matches = make_fetches(
        *(
            make_fetch(n, make_participant(1, race=race))
            for n, race in enumerate([3, 3, 1, 1, 2])
        )
    )
    assert sorted_rows(records.main_team(records.recent_matches(matches))) == [
        (1, "1.1", 2, 3)
    ]


def test_rating_delta_uses_last_point_of_first_day_as_baseline():
    histories = make_histories(
        make_history(
            "unsorted", (1.5, 4050), (2.2, 4020), (2.8, 4000), (1.2, None), (0, 1)
        ),
        make_history("edges", (30.01, 5), (30, 10), (1, 20), (1, 30)),
        make_history("one day", (1.5, 1), (1.4, 2)),
        make_history("emptied", (2, 1), (1, 2)),
        ("emptied", noon(1), None, None),
    )
    assert sorted_rows(ratings.rating_delta(histories, AS_OF)) == [
        ("edges", 2, 20, 3, 25),
        ("emptied", 0, None, 0, None),
        ("one day", 1, None, 1, None),
        ("unsorted", 2, 30, 2, 30),
    ]


def test_million_point_history_is_downsampled_within_its_row(spark):
    end = int(AS_OF.timestamp())
    histories = spark.sql(
        f"""SELECT 'busy' AS legacy_uid, now() AS fetched_ts, sequence({end}L - 1, {end}L - 1000000) AS epoch_seconds,
        sequence(1, int(id) + 1000000) AS ratings FROM range(1)"""
    )
    assert sorted_rows(ratings.rating_delta(histories, AS_OF, spans=[30])) == [
        ("busy", 12, -11 * 86400)
    ]


@pytest.mark.parametrize(("days", "change"), [(30, 30), (90, 230)])
def test_table_uses_lookback_window_and_keeps_opponents_without_history(
    inputs, days, change
):
    opponent_page = page.build_opponent_page(*inputs, AS_OF, days)
    actual = sorted_rows(
        opponent_page.table(race="ZERG").filter("character_id = 1"),
        "position",
        "opponent_uid",
        "mmr",
        "d30",
    )
    assert actual == [(1, "2.3", 230, change), (2, "4.3", 1234, None)]
    assert (
        sorted_rows(
            opponent_page.report().filter("character_id = 1"), "main_uid", "own_d30"
        )
        == [("1.1", -10)] * 3
    )


def test_rejects_unsupported_lookback_window(inputs):
    with pytest.raises(ValueError, match="30 or 90"):
        page.build_opponent_page(*inputs, AS_OF, days=7)


@pytest.mark.parametrize(
    ("choice", "lines"),
    [
        ({}, ["1.1", "2.3", "3.2"]),
        ({"race": "ZERG"}, ["1.1", "2.3"]),
        ({"race": "RANDOM"}, ["1.1"]),
        ({"solo": "3.2"}, ["1.1", "3.2"]),
        ({"solo": "4.3"}, ["1.1", "2.3", "3.2"]),
        ({"solo": "3.2", "race": "ZERG"}, ["1.1", "2.3"]),
    ],
)
def test_chart_filters_always_keep_players_own_series(inputs, choice, lines):
    chart = (
        page.build_opponent_page(*inputs, AS_OF)
        .chart(**choice)
        .filter("character_id = 1")
    )
    assert sorted({uid for (uid,) in sorted_rows(chart, "legacy_uid")}) == lines


def test_race_cards_use_upper_median():
    rows = [(1, "ZERG", 1, 0, delta) for delta in (10, 1, None, 3, 2)] + [
        (1, "TERRAN", 0, 1, None)
    ]
    cards = page.race_cards(
        table(
            "character_id INT, opponent_race STRING, wins INT, losses INT, d30 INT",
            rows,
        )
    )
    assert sorted_rows(cards) == [(1, "TERRAN", 1, 0, 1, None), (1, "ZERG", 5, 5, 0, 3)]


def test_names_sort_by_unicode_collation_with_nulls_last_in_both_directions():
    names = ["Zed", None, "éa", "Eb", "eb"]
    opponents = table(
        "character_id INT, met_order INT, name STRING",
        [(1, *row) for row in enumerate(names)],
    )
    ordered = page.sort_opponents(
        opponents, {"up": ("name", False), "down": ("name", True)}, per_race=False
    )
    assert [name for _, name in sorted_rows(ordered, "up", "name")] == [
        "éa",
        "eb",
        "Eb",
        "Zed",
        None,
    ]
    assert [name for _, name in sorted_rows(ordered, "down", "name")] == [
        "Zed",
        "Eb",
        "eb",
        "éa",
        None,
    ]


def test_search_is_literal_case_insensitive_and_ignores_former_names():
    profiles = table(
        SCHEMAS["ladder_characters"],
        [
            (1, "a.É#1", "EU", None, None, 0, noon(0)),
            (2, "axé#2", "EU", None, 1, 0, noon(0)),
            (3, None, "EU", "A.é#3", 1, 0, noon(0)),
            (4, "a.é#4", "EU", None, 9, 0, noon(0)),
            (4, "renamed#4", "EU", None, 9, 0, noon(1)),
        ],
    )
    hits = search.search_characters(profiles, [" a.é ", "a.é", " "])
    assert sorted_rows(hits, "term", "position", "character_id") == [
        ("a.é", 1, 3),
        ("a.é", 2, 1),
    ]
    assert search.search_characters(profiles, [" "]).isEmpty()
