-- The main matchups' win rates by game length, per region and over all regions, from 100 games on.
-- uses: balance_by_game_length
SELECT season_bnet_id, if(grouping(p.region) = 1, 'ALL', p.region) AS region, league, matchup,
       if(league = 'GRANDMASTER', 5 * floor(game_minute / 5)::INT, game_minute) AS minute_bucket,
       sum(p.wins) / sum(p.games) AS winrate, sum(p.games)::BIGINT AS games
FROM balance_by_game_length p
WHERE matchup IN ('PvT', 'TvZ', 'ZvP') AND game_minute <= 40
GROUP BY season_bnet_id, league, matchup, minute_bucket, ROLLUP (p.region)
HAVING sum(p.games) >= 100
