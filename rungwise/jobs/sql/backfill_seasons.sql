-- The stored frames after a run for the current season and two backfills.
-- uses: fct_balance_frame, dim_season
WITH runs AS (
    SELECT max(season_bnet_id) AS season_bnet_id, 1 AS run FROM dim_season
    UNION ALL SELECT unnest([34, 35]), 2
    UNION ALL SELECT unnest([32, 33, 34]), 3
)
SELECT season_bnet_id, region, league, count(*) AS frames,
       sum(wins)::BIGINT AS wins, sum(games)::BIGINT AS games, last_run
FROM fct_balance_frame
NATURAL JOIN (SELECT season_bnet_id, max(run) AS last_run FROM runs GROUP BY season_bnet_id)
GROUP BY season_bnet_id, region, league, last_run
