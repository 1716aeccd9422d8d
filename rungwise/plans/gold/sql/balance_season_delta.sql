-- Each slice against the season before, with a pooled z-test and the season's patches.
-- uses: balance_profile, dim_season, patch_releases
WITH earlier AS (
    SELECT season_bnet_id + 1 AS season_bnet_id, region, league, matchup,
           wins AS wins_prev, games AS games_prev, winrate AS winrate_prev
    FROM balance_profile
), pairs AS (
    SELECT *, (wins + wins_prev) / (games + games_prev) AS q
    FROM balance_profile JOIN earlier USING (season_bnet_id, region, league, matchup)
)
SELECT season_bnet_id, region, league, matchup, winrate_prev, games_prev,
       winrate AS winrate_cur, games AS games_cur, winrate - winrate_prev AS winrate_delta,
       CASE WHEN games > 0 AND games_prev > 0 AND q BETWEEN 0 AND 1
            THEN abs(winrate_delta) > 1.96 * sqrt(q * (1 - q) * (1 / games_prev + 1 / games))
       END AS delta_significant,
       (SELECT string_agg(version, ', ' ORDER BY release_ts, version)
        FROM dim_season season JOIN patch_releases USING (region)
        WHERE season.season_bnet_id = pairs.season_bnet_id AND season.region = pairs.region
          AND start_ts <= release_ts AND release_ts < end_ts) AS patches_in_season
FROM pairs
