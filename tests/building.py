"""Builders for small test inputs. All names and results in the tests are synthetic."""

import itertools
import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rungwise.sources import feeds
from rungwise.sources.archive import DELIVERY_SCHEMA, SCHEMAS

_serial = itertools.count()


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(offset: int) -> date:
    """Return the date ``offset`` days after 1 April 2025."""
    return date(2025, 4, 1) + timedelta(days=offset)


def noon(offset: int) -> datetime:
    return utc_timestamp(f"{day(offset)}T12:00")


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries. Columns missing from a dictionary are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(schema: str, rows: list) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def make_delivery(
    feed: feeds.Feed,
    payload,
    ingest_ts: datetime = noon(0),
    name: str | None = None,
    **params,
) -> dict:
    """Build the row for one landed file. A string or ``None`` payload is used as is; others are serialized to JSON."""
    hour_partition = f"/hh={ingest_ts:%H}" if feed.hourly else ""
    folder = f"raw/source={feed.source}/endpoint={feed.endpoint}/dt={ingest_ts:%Y-%m-%d}{hour_partition}"
    return {
        "file_path": f"{folder}/{name or f'{next(_serial):06d}'}.json.gz",
        "source": feed.source,
        "endpoint": feed.endpoint,
        "ingest_ts": ingest_ts,
        "arrived_ts": ingest_ts,
        "request_params": (
            json.dumps({key: str(value) for key, value in params.items()})
            if params
            else None
        ),
        "payload": (
            payload
            if payload is None or isinstance(payload, str)
            else json.dumps(payload)
        ),
    }


def make_documents(*deliveries: dict) -> DataFrame:
    return table(DELIVERY_SCHEMA, list(deliveries))


def team(team_id, wins=1, losses=0, race=1, character=1, **fields) -> dict:
    """Build a team record for the ladder listing."""
    return {
        "id": team_id,
        "legacyUid": f"uid.{character}.{race}",
        "region": "EU",
        "leagueType": 4,
        "rating": 4000,
        "wins": wins,
        "losses": losses,
        "members": [{"character": {"id": character, "name": f"Player#{character}"}}],
    } | fields


def make_pro_match(
    match_id, score=(2, 1), races="PT", players=(1, 2), played: date = day(0), **fields
) -> dict:
    """Build a match record for the pro results feed."""
    return {
        "id": match_id,
        "date": str(played),
        "period": "/period/7/",
        "pla": {"id": players[0]},
        "plb": {"id": players[1]},
        "rca": races[0],
        "rcb": races[1],
        "sca": score[0],
        "scb": score[1],
    } | fields


def make_balance_report(
    frames: list[tuple], ingest_ts: datetime = noon(0), season: int = 65
) -> dict:
    """Build the delivery of a PvT balance report for one map. Each frame is a ``(minute, wins, games)`` tuple."""
    payload = {
        "frames": [
            {"mapStatsFilmId": 1, "number": minute, "wins": wins, "games": games}
            for minute, wins, games in frames
        ],
        "films": {"1": {"mapId": 3, "mapStatsFilmSpecId": 2}},
        "specs": {"2": {"race": 2, "versusRace": "terran", "frameDuration": "PT1M"}},
        "maps": {"3": {"name": "Three"}},
    }
    return make_delivery(
        feeds.BALANCE_REPORTS,
        payload,
        ingest_ts,
        season=season,
        region="EU",
        league="MASTER",
    )


def make_participant(
    character, decision="WIN", race=1, rating=4000, name="Someone#1", pro=None
) -> dict:
    """Build a ladder match participant."""
    member = {"character_id": character, "name": name, "pro_nickname": pro}
    team_record = {
        "legacy_uid": f"{character}.{race}",
        "rating": rating,
        "members": [member],
    }
    return {"character_id": character, "decision": decision, "team": team_record}


def make_fetch(
    match_id,
    *participants: dict,
    played: datetime | None = noon(0),
    fetched=noon(1),
    kind="_1V1",
) -> dict:
    """Build the row for one fetch of a ladder match."""
    return {
        "match_id": match_id,
        "requested_character_id": 0,
        "fetched_ts": fetched,
        "match_type": kind,
        "match_ts": played,
        "participants": list(participants),
    }


def make_fetches(*rows: dict) -> DataFrame:
    return table(SCHEMAS["ladder_matches"], list(rows))


def add_to_archive(data_dir: Path, name: str, rows: list | pa.Table) -> None:
    """Append ``rows`` to an archive table as a new Parquet file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(SCHEMAS[name], rows)
    )
    pq.write_table(arrow_table, table_dir / f"part-{next(_serial):06d}.parquet")
