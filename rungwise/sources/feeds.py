"""Definitions of the thirteen feeds, with schemas for the response fields that the warehouse reads."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A single endpoint of a data source.

    ``payload`` and ``params`` are the schemas of the response and its request parameters, in Spark DDL with
    uppercase type names. Timestamps and dates are strings, as they are in JSON. VARIANT is used for codes
    that may be either a number or a name. Responses may contain additional fields.
    """

    source: str
    endpoint: str
    archive_table: str
    payload: str
    params: str | None = None
    hourly: bool = False

    @property
    def name(self) -> str:
        return f"{self.source}/{self.endpoint}"

    @property
    def is_array(self) -> bool:
        """Whether the response is a JSON array rather than an object."""
        return self.payload.startswith("ARRAY")


SEASONS = Feed(
    "ladder",
    "seasons",
    "raw_calendar",
    """ARRAY<STRUCT<
        battlenetId: INT, region: STRING, id: INT, number: INT, year: INT, start: STRING, end: STRING
    >>""",
)
PATCHES = Feed(
    "ladder",
    "patches",
    "raw_calendar",
    """ARRAY<STRUCT<
        patch: STRUCT<id: BIGINT, build: BIGINT, version: STRING, versus: BOOLEAN>,
        releases: STRUCT<US: STRING, EU: STRING, KR: STRING>
    >>""",
)
PLAYER_BASE = Feed(
    "ladder",
    "player-base",
    "raw_stats",
    """ARRAY<STRUCT<
        season: INT, playerBase: BIGINT, playerCount: BIGINT,
        lowActivityPlayerCount: BIGINT, mediumActivityPlayerCount: BIGINT, highActivityPlayerCount: BIGINT
    >>""",
)
ACTIVITY = Feed(
    "ladder",
    "activity",
    "raw_stats",
    """MAP<STRING, STRUCT<
        regionGamesPlayed: MAP<STRING, BIGINT>, leagueGamesPlayed: MAP<STRING, BIGINT>,
        raceGamesPlayed: MAP<STRING, BIGINT>, raceTeamCount: MAP<STRING, BIGINT>
    >>""",
    hourly=True,
)
TIER_THRESHOLDS = Feed(
    "ladder",
    "tier-thresholds",
    "raw_stats",
    "MAP<STRING, MAP<STRING, MAP<STRING, ARRAY<INT>>>>",
    params="STRUCT<season: INT>",
    hourly=True,
)
BALANCE_REPORTS = Feed(
    "ladder",
    "balance-reports",
    "raw_balance_reports",
    """STRUCT<
        frames: ARRAY<STRUCT<mapStatsFilmId: BIGINT, number: INT, wins: BIGINT, games: BIGINT>>,
        films: MAP<STRING, STRUCT<mapId: VARIANT, mapStatsFilmSpecId: VARIANT>>,
        specs: MAP<STRING, STRUCT<race: VARIANT, versusRace: VARIANT, frameDuration: STRING>>,
        maps: MAP<STRING, STRUCT<name: STRING>>
    >""",
    params="STRUCT<season: INT, region: STRING, league: STRING, tier: STRING>",
)
TEAMS = Feed(
    "ladder",
    "teams",
    "raw_teams",
    """ARRAY<STRUCT<
        id: BIGINT, legacyUid: STRING, region: STRING, leagueType: INT, tierType: INT, divisionId: BIGINT,
        rating: INT, wins: INT, losses: INT, lastPlayed: STRING, globalRank: INT, regionRank: INT,
        members: ARRAY<STRUCT<
            character: STRUCT<id: BIGINT, name: STRING>, proId: BIGINT, proNickname: STRING
        >>
    >>""",
    params="STRUCT<season: INT>",
)
PRO_PERIODS = Feed(
    "pro", "periods", "raw_calendar", "STRUCT<id: INT, start: STRING, end: STRING>"
)
PRO_MATCHES = Feed(
    "pro",
    "matches",
    "raw_pro_matches",
    """ARRAY<STRUCT<
        id: BIGINT, date: STRING, period: STRING, pla: STRUCT<id: BIGINT>, plb: STRUCT<id: BIGINT>,
        rca: STRING, rcb: STRING, sca: INT, scb: INT, offline: BOOLEAN
    >>""",
)
PRO_RATINGS = Feed(
    "pro",
    "ratings",
    "raw_pro_ratings",
    """ARRAY<STRUCT<
        player: STRUCT<id: BIGINT, tag: STRING, race: STRING>,
        rating: DOUBLE, rating_vt: DOUBLE, rating_vz: DOUBLE, rating_vp: DOUBLE, decay: INT
    >>""",
    params="STRUCT<period: INT>",
)
OFFICIAL_SEASON = Feed("official", "season", "raw_official", "STRUCT<seasonId: INT>")
OFFICIAL_LEAGUE = Feed(
    "official",
    "league",
    "raw_official",
    """STRUCT<tier: ARRAY<STRUCT<
        id: INT, min_rating: INT, max_rating: INT, division: ARRAY<STRUCT<member_count: INT>>
    >>>""",
    params="STRUCT<region: STRING, seasonId: INT, leagueId: INT>",
)
OFFICIAL_GM_LADDER = Feed(
    "official", "gm-ladder", "raw_official", "MAP<STRING, VARIANT>"
)

ALL_FEEDS = (
    SEASONS,
    PATCHES,
    PLAYER_BASE,
    ACTIVITY,
    TIER_THRESHOLDS,
    BALANCE_REPORTS,
    TEAMS,
    PRO_PERIODS,
    PRO_MATCHES,
    PRO_RATINGS,
    OFFICIAL_SEASON,
    OFFICIAL_LEAGUE,
    OFFICIAL_GM_LADDER,
)
