-- Each map's win rate and games against those of its slice.
-- uses: matchup_frames, balance_profile
SELECT f.season_bnet_id, f.region, f.league, f.matchup, map_id, map_name,
       sum(f.wins)::BIGINT AS wins,
       sum(f.games)::BIGINT AS games,
       if(sum(f.games) != 0, sum(f.wins) / sum(f.games), NULL) AS map_winrate,
       if(whole.games != 0, whole.wins / whole.games, NULL) AS pool_winrate,
       map_winrate - pool_winrate AS map_deviation,
       if(whole.games != 0, sum(f.games) / whole.games, NULL) AS games_share
FROM matchup_frames f
JOIN balance_profile whole ON (whole.season_bnet_id, whole.region, whole.league, whole.matchup)
     IS NOT DISTINCT FROM (f.season_bnet_id, f.region, f.league, f.matchup)
GROUP BY f.season_bnet_id, f.region, f.league, f.matchup, map_id, map_name, whole.wins, whole.games
