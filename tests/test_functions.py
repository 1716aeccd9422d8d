from datetime import date

import pytest

from rungwise.functions import json_text, labels, stats, utc
from rungwise.functions.registration import register_sql_functions
from rungwise.functions.syntax import quoted


@pytest.fixture
def evaluate(spark):
    register_sql_functions(spark)
    return lambda *expressions: list(
        spark.sql(f"SELECT {', '.join(expressions)}").first()
    )


def test_league_name_maps_codes(evaluate):
    names = evaluate(*(f"league_name({code})" for code in (0, 6, 7, -1, -2, "NULL")))
    assert names == ["BRONZE", "GRANDMASTER", None, None, None, None]


def test_race_name_accepts_code_or_case_insensitive_name(evaluate):
    names = evaluate(
        *(
            f"race_name('{text}')"
            for text in ("zerg", "2", "RANDOM", "", "T", "5", " 1")
        )
    )
    assert names == ["ZERG", "PROTOSS", "RANDOM", None, None, None, None]


def test_team_race_parses_uid_suffix(evaluate):
    uids = ("7.1", "7.4", "7.11", "7.5", "1", "7.1\n")
    assert evaluate(*(f"team_race('{uid}')" for uid in uids)) == [
        "TERRAN",
        "RANDOM",
        None,
        None,
        None,
        None,
    ]


def test_extract_trailing_id(evaluate):
    paths = ("/v1/period/710/", "/v1/period/9", "/v1/period/", "/5//", "99999999999")
    assert evaluate(*(labels.extract_trailing_id(quoted(path)) for path in paths)) == [
        710,
        9,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("wins", "games", "bounds"),
    [
        (50, 100, [0.403829088, 0.596170912]),
        (0, 10, [-0.000028899, 0.277485546]),
        (10, 10, [0.722514454, 1.000028899]),
        (2 * 10**18, 4 * 10**18, [0.5, 0.5]),
        (0, 0, [None, None]),
        (20, 10, [None, None]),
    ],
)
def test_wilson_interval(evaluate, wins, games, bounds):
    actual = evaluate(f"wilson_low({wins}, {games})", f"wilson_high({wins}, {games})")
    assert actual == pytest.approx(bounds, abs=1e-9)


def test_significance_at_threshold_and_with_zero_variance(evaluate):
    samples = (
        "50, 100, 63, 100",
        "50, 100, 64, 100",
        "0, 10, 0, 10",
        "0, 0, 5, 10",
        "30, 10, 5, 10",
    )
    actual = evaluate(*(f"prop_diff_significant({sample})" for sample in samples))
    assert actual == [False, True, False, None, None]


def test_to_percent_rounds_half_away_from_zero(evaluate):
    assert evaluate(stats.to_percent("0.0625D"), stats.to_percent("-0.0625D")) == [
        6.3,
        -6.3,
    ]


def test_utc_functions_ignore_session_time_zone(evaluate):
    timestamp = "TIMESTAMP '2025-03-09T02:07:09.000042Z'"
    assert evaluate(utc.utc_date(timestamp), utc.hour_label(timestamp)) == [
        date(2025, 3, 9),
        "02",
    ]
    assert evaluate(
        utc.format_iso_timestamp(timestamp, microseconds=True),
        utc.format_iso_timestamp(utc.hour_start(timestamp)),
    ) == [
        "2025-03-09T02:07:09.000042Z",
        "2025-03-09T02:00:00Z",
    ]
    assert evaluate(utc.format_iso_timestamp("TIMESTAMP '1969-12-31T23:59:59.5Z'")) == [
        "1969-12-31T23:59:59Z"
    ]


def test_valid_json_requires_exactly_one_complete_value(evaluate):
    valid = ["[1]", ' {"a": [null]} ', "null", '"text"', "4", '{"a": 1, "a": 2}']
    # Synthetic malformed JSON.
    malformed = [
        "",
        "[1",
        "[1] x",
        "[1]]",
        '{"a":1}}',
        "[1],[2]",
        "{'a':1}",
        "[NaN]",
        "[1,]",
        "[01]",
    ]
    malformed += ["[1][2]", '["a\tb"]', r'["\x"]', '[{"a":1]}', "nul", '"open']
    # Injection attempts that extend or close the enclosing JSON document.
    malformed += [
        '[{"id":1}],"x":2',
        '[{"id":1}],"complete":true} junk',
        '1},"body":{"a":2',
        "1}} junk",
        " ",
    ]
    literals = list(map(quoted, valid + malformed))
    expected = [False] * len(valid) + [True] * len(malformed)
    assert evaluate(*map(json_text.is_broken, literals)) == expected


def test_quoted_strings_round_trip_through_sql(evaluate):
    texts = ["it's", "back\\slash", "' OR true --", "${spark.app.name}"]
    assert evaluate(*map(quoted, texts)) == texts
