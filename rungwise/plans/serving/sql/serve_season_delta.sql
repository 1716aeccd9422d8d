-- The main matchups' season changes in percent. Decimals make exact halves go away from zero.
-- uses: balance_season_delta
SELECT season_bnet_id, region, league, matchup,
       round((100 * winrate_prev)::DECIMAL(30, 10), 1)::DOUBLE AS winrate_prev_pct,
       round((100 * winrate_cur)::DECIMAL(30, 10), 1)::DOUBLE AS winrate_cur_pct,
       round((100 * winrate_delta)::DECIMAL(30, 10), 1)::DOUBLE AS delta_pct,
       delta_significant, patches_in_season, games_prev, games_cur
FROM balance_season_delta
WHERE matchup IN ('PvT', 'TvZ', 'ZvP')
