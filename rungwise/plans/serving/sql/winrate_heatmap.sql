-- Twelve grid rows for each served season.
-- uses: serve_profile, list_seasons
WITH choices AS (
    SELECT *, unnest(['DIAMOND', 'MASTER', 'GRANDMASTER']) AS league
    FROM (SELECT season_bnet_id, unnest(['ALL', 'US', 'EU', 'KR']) AS region FROM list_seasons)
)
SELECT season_bnet_id, region, league,
       max(winrate) FILTER (matchup = 'PvT') AS pvt_winrate, max(games) FILTER (matchup = 'PvT') AS pvt_games,
       max(winrate) FILTER (matchup = 'TvZ') AS tvz_winrate, max(games) FILTER (matchup = 'TvZ') AS tvz_games,
       max(winrate) FILTER (matchup = 'ZvP') AS zvp_winrate, max(games) FILTER (matchup = 'ZvP') AS zvp_games
FROM choices LEFT JOIN serve_profile USING (season_bnet_id, region, league)
GROUP BY season_bnet_id, region, league
