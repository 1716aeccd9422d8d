-- The season changes of each league and region choice, from the highest current win rate.
-- uses: serve_season_delta
SELECT *, (rank() OVER (PARTITION BY region_filter, league ORDER BY winrate_cur_pct DESC NULLS LAST))::INT
           AS position
FROM (SELECT unnest(['ALL', 'US', 'EU', 'KR']) AS region_filter)
JOIN serve_season_delta ON region_filter IN ('ALL', region)
WHERE league IN ('DIAMOND', 'MASTER', 'GRANDMASTER')
