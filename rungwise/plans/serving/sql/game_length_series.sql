-- The numbered points of each game length curve.
-- uses: serve_game_length
SELECT season_bnet_id, region, league, matchup,
       (row_number() OVER (curve ORDER BY minute_bucket))::INT AS position, minute_bucket, winrate,
       (count(*) OVER curve)::INT AS points
FROM serve_game_length
WINDOW curve AS (PARTITION BY season_bnet_id, region, league, matchup)
