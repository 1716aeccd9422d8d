"""Season and patch dimensions. Records are retained after they disappear from the source feed."""

from pyspark.sql import DataFrame

from rungwise.domain import REGIONS
from rungwise.functions.utc import parse_iso_timestamp
from rungwise.operators.ranking import latest_per_key
from rungwise.sources import feeds
from rungwise.sources.decoding import RECORD_VERSION, records


def dim_season(documents: DataFrame) -> DataFrame:
    """Return the latest start and end times per season and region. ``end_ts`` may be null for ongoing seasons."""
    seasons = records(documents, feeds.SEASONS).selectExpr(
        "record.battlenetId AS season_bnet_id",
        "record.region",
        "record.id AS source_season_id",
        "record.number AS season_number",
        "record.year AS season_year",
        f"{parse_iso_timestamp('record.start')} AS start_ts",
        f"{parse_iso_timestamp('record.end')} AS end_ts",
        *RECORD_VERSION,
    )
    return latest_per_key(seasons, ["season_bnet_id", "region"], RECORD_VERSION).drop(
        *RECORD_VERSION
    )


def dim_patch(documents: DataFrame) -> DataFrame:
    """Return the latest build, version, balance flag (``is_versus``) and regional release times per patch."""
    patches = records(documents, feeds.PATCHES).selectExpr(
        "record.patch.id AS patch_id",
        "record.patch.build",
        "record.patch.version",
        "record.patch.versus AS is_versus",
        *(
            f"{parse_iso_timestamp(f'record.releases.{region}')} AS release_{region.lower()}"
            for region in REGIONS
        ),
        *RECORD_VERSION,
    )
    return latest_per_key(patches, ["patch_id"], RECORD_VERSION).drop(*RECORD_VERSION)
