-- The season changes of each league and region choice, significant and large ones first.
-- uses: serve_season_delta
SELECT region_filter, season_bnet_id, region, league, matchup, delta_pct, delta_significant, patches_in_season,
       (rank() OVER (PARTITION BY region_filter, league
                     ORDER BY ifnull(delta_significant, false) DESC, ifnull(abs(delta_pct), 0) DESC))::INT
           AS position
FROM serve_season_delta
JOIN (SELECT unnest(['ALL', 'US', 'EU', 'KR']) AS region_filter) ON region_filter IN ('ALL', region)
WHERE league IN ('DIAMOND', 'MASTER', 'GRANDMASTER')
