-- Each season's win rate change, split into the part on shared maps and the rest.
-- uses: matchup_frames, balance_profile
WITH maps AS (
    SELECT season_bnet_id, region, league, matchup, map_id, whole.winrate AS pool,
           sum(f.wins) / sum(f.games) AS rate, sum(f.games) / whole.games AS share
    FROM matchup_frames f JOIN balance_profile whole USING (season_bnet_id, region, league, matchup)
    GROUP BY season_bnet_id, region, league, matchup, map_id, whole.winrate, whole.games
    HAVING sum(f.games) > 0 AND rate IS NOT NULL
)
SELECT later.season_bnet_id, region, league, matchup, count(*) AS shared_maps,
       later.pool - earlier.pool AS winrate_delta,
       sum((later.rate - earlier.rate) * (later.share + earlier.share)) / 2 AS same_map_effect,
       winrate_delta - same_map_effect AS map_pool_effect
FROM maps later JOIN maps earlier USING (region, league, matchup, map_id)
WHERE later.season_bnet_id = earlier.season_bnet_id + 1
GROUP BY later.season_bnet_id, region, league, matchup, winrate_delta
