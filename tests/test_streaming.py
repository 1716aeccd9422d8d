"""Streams end up equal to their batch results, whatever the order, the batches and the stops."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rungwise import duckdb_sql
from rungwise.sources import feeds
from rungwise.sources.archive import DELIVERY_TABLES, stream_tables
from rungwise.streaming import queries
from rungwise.streaming.latest import HourlyActivity
from rungwise.streaming.mirror import RawMirror
from rungwise.streaming.rivalries import HeadToHead
from rungwise.streaming.rollups import GamesPlayed
from tests.building import (
    add_to_archive,
    day,
    make_delivery,
    make_documents,
    make_fetch,
    make_fetches,
    noon,
    make_participant,
    team,
)
from tests.comparing import assert_same_rows, sorted_rows, run_sql


@pytest.mark.parametrize(
    ("query", "tables", "commits_per_batch"),
    [
        (queries.stream_raw_pickup, DELIVERY_TABLES, 1),
        (queries.stream_latest_pro_matches, ["raw_pro_matches"], 1),
        (queries.stream_balance_profile, ["raw_balance_reports"], 2),
        (queries.stream_hourly_activity, ["raw_stats"], 1),
        (queries.stream_daily_team_snapshots, ["raw_teams"], 1),
        (queries.stream_games_delta, ["raw_teams"], 2),
        (queries.stream_head_to_head, ["ladder_matches"], 2),
    ],
)
def test_shuffled_overlapping_batches_with_a_stop(
    spark, damaged_archive, tmp_path, stop_at_commit, query, tables, commits_per_batch
):
    def deliver(third: int):
        """Add half of the shuffled rows, starting at one of three places, and catch up."""
        for name in tables:
            rows = pq.read_table(Path(damaged_archive) / f"{name}.parquet")
            add_to_archive(
                tmp_path / "in",
                name,
                rows.slice(third * len(rows) // 3, len(rows) // 2),
            )
        return query(
            spark,
            str(tmp_path / "in"),
            target=str(tmp_path / "out"),
            compact=third == 1,
        )

    deliver(2)
    stop_at_commit(commits_per_batch)
    with pytest.raises(StreamingQueryException):
        deliver(0)
    assert_same_rows(
        deliver(1), run_sql(duckdb_sql.statement(query.__name__), damaged_archive)
    )


def test_a_refetch_takes_back_what_the_earlier_copy_gave(spark, tmp_path):
    rivalries = HeadToHead(spark, str(tmp_path))

    def absorb(*rows):
        for _repeat in range(2):
            rivalries.absorb(rivalries.prepare(make_fetches(*rows)))
        return sorted_rows(rivalries.read().filter("character_id = 1"))

    assert absorb(
        make_fetch(1, make_participant(1, None), make_participant(2), played=noon(1)),
        make_fetch(2, make_participant(1), make_participant(2), played=noon(5)),
        make_fetch(3, make_participant(1), make_participant(3), played=None),
    ) == [(1, 2, 2, 1, 0, noon(5)), (1, 3, 1, 1, 0, None)]
    assert absorb(
        make_fetch(
            1,
            make_participant(1, "LOSS"),
            make_participant(2),
            played=noon(1),
            fetched=noon(9),
        ),
        make_fetch(
            2,
            make_participant(1, "LOSS"),
            make_participant(2),
            played=noon(8),
            fetched=noon(0),
        ),
    ) == [(1, 2, 2, 1, 1, noon(5)), (1, 3, 1, 1, 0, None)]
    assert absorb(
        make_fetch(
            2,
            make_participant(1),
            make_participant(10**9),
            played=noon(5),
            fetched=noon(9),
        ),
        make_fetch(
            3, make_participant(1), make_participant(3), fetched=noon(9), kind="CUSTOM"
        ),
    ) == [(1, 2, 1, 0, 1, noon(1)), (1, 10**9, 1, 1, 0, noon(5))]


def test_no_activity_file_is_too_late(spark, tmp_path):
    hours = HourlyActivity(spark, str(tmp_path / "out"))
    for offset, count in ((30, 2), (31, 3), (0, 1)):
        counts = {"35": {"regionGamesPlayed": {"EU": count}}}
        add_to_archive(
            tmp_path, "raw_stats", [make_delivery(feeds.ACTIVITY, counts, noon(offset))]
        )
        hours.catch_up(stream_tables(spark, str(tmp_path), ["raw_stats"]))
    assert [count for (count,) in sorted_rows(hours.read(), "games_played")] == [
        1,
        2,
        3,
    ]


def test_a_running_mirror_follows_new_files_and_ignores_other_paths(spark, tmp_path):
    first = make_delivery(feeds.TEAMS, "[]")
    second = make_delivery(feeds.TEAMS, None)
    add_to_archive(
        tmp_path, "raw_teams", [first, second | {"file_path": "logs/raw/run.txt"}]
    )
    mirror = RawMirror(spark, str(tmp_path / "out"))
    running = mirror.follow(
        stream_tables(spark, str(tmp_path), ["raw_teams"], bytes_per_batch=1),
        every="1 second",
    )
    try:
        running.processAllAvailable()
        add_to_archive(tmp_path, "raw_teams", [first, second])
        running.processAllAvailable()
    finally:
        running.stop()
    assert sorted_rows(mirror.read()) == [tuple(first.values()), tuple(second.values())]


def count_rows_written(live, root: Path, batch) -> int:
    before = set(root.rglob("*.parquet"))
    live.absorb(live.prepare(batch))
    return sum(
        pq.read_metadata(path).num_rows
        for path in set(root.rglob("*.parquet")) - before
    )


def test_a_new_match_writes_only_itself_and_its_two_records(spark, tmp_path):
    rivalries = HeadToHead(spark, str(tmp_path))
    count_rows_written(
        rivalries,
        tmp_path,
        make_fetches(
            *(
                make_fetch(n, make_participant(1), make_participant(2 + n % 50))
                for n in range(1, 200)
            )
        ),
    )
    assert (
        count_rows_written(
            rivalries,
            tmp_path,
            make_fetches(make_fetch(0, make_participant(1), make_participant(2))),
        )
        == 3
    )


def test_a_new_day_writes_only_its_week_and_its_teams(spark, tmp_path):
    def pages(*days):
        return make_documents(
            *(
                make_delivery(feeds.TEAMS, [team(1, wins)], noon(offset))
                for offset, wins in days
            )
        )

    games = GamesPlayed(spark, str(tmp_path))
    count_rows_written(
        games, tmp_path, pages(*((offset, offset) for offset in range(1, 62)))
    )
    # Day 62 is a Monday.
    assert count_rows_written(games, tmp_path, pages((62, 5))) == 2
    assert sorted_rows(games.read()) == [(1, 62, 66, 1, day(62), 5, 5)]
    for _repeat in range(2):
        count_rows_written(games, tmp_path, pages((0, 3), (63, 9)))
        assert sorted_rows(games.read()) == [(1, 64, 73, 2, day(63), 9, 4)]


def test_a_backlog_is_cut_into_batches(spark, tmp_path):
    for _ in range(3):
        add_to_archive(tmp_path, "raw_teams", [make_delivery(feeds.TEAMS, "[]")])
    volume = queries.stream_raw_pickup(
        spark, str(tmp_path), target=str(tmp_path / "out"), bytes_per_batch=1
    )
    assert (
        sorted_rows(volume, "files") == [(3,)]
        and len(list(tmp_path.glob("out/files/versions/0*"))) == 3
    )
