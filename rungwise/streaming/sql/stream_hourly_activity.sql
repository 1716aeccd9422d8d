-- The activity snapshots with the start of their hour.
-- uses: fct_activity_snapshot
SELECT to_timestamp(floor(epoch(snapshot_ts) / 3600) * 3600) AS hour_start,
       season_bnet_id, dimension, dimension_value, snapshot_ts, team_count, games_played
FROM fct_activity_snapshot
