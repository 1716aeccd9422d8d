"""Domain constants and conventions shared by all analyses."""

# Skill tiers in ascending order, encoded as 0 to 6 in the feeds.
LEAGUES = ("BRONZE", "SILVER", "GOLD", "PLATINUM", "DIAMOND", "MASTER", "GRANDMASTER")
# The leagues for which teams and balance reports are collected.
TOP_LEAGUES = ("DIAMOND", "MASTER", "GRANDMASTER")

# Factions, encoded as 1 to 4 in the feeds.
RACES = ("TERRAN", "PROTOSS", "ZERG", "RANDOM")
# Race codes used in pro matches. Random is excluded because those matches say nothing about balance.
PRO_RACES = ("T", "P", "Z")
# Each non-mirror matchup once, from the perspective of the first race.
MAIN_MATCHUPS = ("PvT", "TvZ", "ZvP")

REGIONS = ("US", "EU", "KR")
# Region label for rows aggregated across all regions.
ALL_REGIONS = "ALL"
# The pro scene is global, so its season and patch dates come from a single region's calendar.
PRO_CALENDAR_REGION = "EU"

# Length in days of the comparison windows before and after a patch.
PATCH_WINDOW_DAYS = 28

# Grouping keys for ladder win rates.
SLICE_KEYS = ("season_bnet_id", "region", "league", "matchup")
