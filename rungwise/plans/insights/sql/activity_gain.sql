-- The games by which each activity count exceeds all earlier ones, and its share of them.
-- uses: fct_activity_snapshot
WITH gains AS (
    SELECT snapshot_ts, season_bnet_id, dimension, dimension_value,
           max(snapshot_ts) OVER earlier AS previous_ts,
           greatest(games_played - max(games_played) OVER earlier, 0) AS games_gained
    FROM fct_activity_snapshot
    WHERE games_played IS NOT NULL
    WINDOW earlier AS (PARTITION BY season_bnet_id, dimension, dimension_value ORDER BY snapshot_ts
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, games_gained / nullif(sum(games_gained) OVER (PARTITION BY snapshot_ts, season_bnet_id, dimension), 0)
           AS share
FROM gains
WHERE previous_ts IS NOT NULL
