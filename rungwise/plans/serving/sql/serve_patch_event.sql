-- The main matchups' pro shifts in percent, where both phases have 100 matches.
-- uses: patch_event_study
SELECT version, release_ts, matchup,
       round((100 * winrate_delta)::DECIMAL(30, 10), 1)::DOUBLE AS delta_pct,
       delta_significant, games_pre, games_post,
       (dense_rank() OVER (ORDER BY release_ts))::INT AS release_order
FROM patch_event_study
WHERE matchup IN ('PvT', 'TvZ', 'ZvP') AND least(games_pre, games_post) >= 100
