"""Flatten balance reports into frames: wins and games by map, race pair and game minute."""

from pyspark.sql import DataFrame

from rungwise.functions.labels import race_name
from rungwise.functions.syntax import with_pushdown_barrier, struct_of
from rungwise.operators.ranking import latest_per_key
from rungwise.sources import feeds
from rungwise.sources.decoding import RECORD_VERSION, decode, explode_records

FRAME_KEY = (
    "season_bnet_id",
    "region",
    "league",
    "tier",
    "map_id",
    "race",
    "versus_race",
    "frame_number",
)


def _resolve_films() -> str:
    """Return SQL that adds map and race details to a report's films, in order. Films with no spec become null."""
    spec = "payload.specs[film.mapStatsFilmSpecId]"
    film_struct = struct_of(
        [
            "try_cast(film.mapId AS INT) AS map_id",
            "payload.maps[film.mapId].name AS map_name",
            f"{race_name(f'{spec}.race')} AS race",
            f"{race_name(f'{spec}.versusRace')} AS versus_race",
            f"{spec}.frameDuration AS frame_duration",
        ]
    )
    has_spec = "map_contains_key(payload.specs, film.mapStatsFilmSpecId)"
    return f"transform(map_values(payload.films), film -> if({has_spec}, {film_struct}, NULL))"


def extract_frame_observations(documents: DataFrame) -> DataFrame:
    """Return every frame with a matching film and spec, including its version columns.

    IDs are scoped to a single report, so they are resolved within the row, once per film and
    without a join.
    """
    reports = decode(documents, feeds.BALANCE_REPORTS).selectExpr(
        "ingest_ts",
        "file_path",
        "params",
        "payload.frames",
        "try_cast(map_keys(payload.films) AS ARRAY<BIGINT>) AS film_ids",
        f"{_resolve_films()} AS films",
    )
    film_lookup = with_pushdown_barrier(
        "get(films, int(array_position(film_ids, record.mapStatsFilmId)) - 1)"
    )
    frames = explode_records(reports, "frames").selectExpr(
        "*", f"{film_lookup} AS film"
    )
    return frames.filter("film IS NOT NULL").selectExpr(
        "params.season AS season_bnet_id",
        "params.region",
        "params.league",
        "params.tier",
        "film.*",
        "record.number AS frame_number",
        "record.wins",
        "record.games",
        *RECORD_VERSION,
    )


def fct_balance_frame(documents: DataFrame) -> DataFrame:
    """Return the latest counts for each frame.

    Reports are cumulative, so newer counts replace older ones instead of being summed. A frame missing
    from newer reports keeps its last known counts.
    """
    return latest_per_key(
        extract_frame_observations(documents), FRAME_KEY, RECORD_VERSION
    ).drop(*RECORD_VERSION)
