-- How many slices of each season and matchup rose and fell.
-- uses: balance_season_delta
SELECT season_bnet_id, matchup, count(*) AS slices,
       count(*) FILTER (winrate_delta > 0) AS rose,
       count(*) FILTER (winrate_delta < 0) AS fell,
       count(*) FILTER (winrate_delta > 0 AND delta_significant) AS significant_rises,
       count(*) FILTER (winrate_delta < 0 AND delta_significant) AS significant_falls,
       min(winrate_delta) AS min_delta, max(winrate_delta) AS max_delta,
       count(patches_in_season) AS patched_slices
FROM balance_season_delta
WHERE winrate_delta IS NOT NULL
GROUP BY season_bnet_id, matchup
