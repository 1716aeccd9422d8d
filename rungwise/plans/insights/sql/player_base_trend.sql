-- Each season's player count against that of the day counted before.
-- uses: fct_player_base
WITH counted AS (
    FROM fct_player_base WHERE season_bnet_id IS NOT NULL AND player_count IS NOT NULL
)
SELECT later.snapshot_date, later.season_bnet_id, later.player_count,
       (later.player_count - earlier.player_count) / (later.snapshot_date - earlier.snapshot_date)
           AS players_gained_per_day,
       later.high_activity_cnt / nullif(later.player_count, 0) AS high_activity_share
FROM counted later
ASOF LEFT JOIN counted earlier
  ON later.season_bnet_id = earlier.season_bnet_id AND later.snapshot_date > earlier.snapshot_date
