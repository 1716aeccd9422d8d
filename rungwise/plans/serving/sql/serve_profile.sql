-- The main matchups' win rates per region and over all regions.
-- uses: balance_profile
SELECT season_bnet_id, if(grouping(p.region) = 1, 'ALL', p.region) AS region, league, matchup,
       if(sum(p.games) > 0, sum(p.wins) / sum(p.games), NULL) AS winrate, sum(p.games)::BIGINT AS games
FROM balance_profile p
WHERE matchup IN ('PvT', 'TvZ', 'ZvP')
GROUP BY season_bnet_id, league, matchup, ROLLUP (p.region)
