-- Each patch's pro shift beside the ladder's shifts in the season of its release.
-- uses: patch_event_study, dim_season, serve_profile
WITH dated AS (
    SELECT *, (SELECT max(season_bnet_id) FROM dim_season
               WHERE region = 'EU' AND start_ts <= release_ts AND release_ts < end_ts) AS season_bnet_id
    FROM patch_event_study
    WHERE matchup IN ('PvT', 'TvZ', 'ZvP')
), ladder AS (
    SELECT later.season_bnet_id, matchup,
           max(later.winrate - earlier.winrate) FILTER (league = 'DIAMOND') AS diamond_delta,
           max(later.winrate - earlier.winrate) FILTER (league = 'MASTER') AS master_delta,
           max(later.winrate - earlier.winrate) FILTER (league = 'GRANDMASTER') AS gm_delta
    FROM serve_profile later JOIN serve_profile earlier USING (region, league, matchup)
    WHERE region = 'ALL' AND later.season_bnet_id = earlier.season_bnet_id + 1
    GROUP BY later.season_bnet_id, matchup
)
SELECT version, release_ts, matchup, season_bnet_id, diamond_delta, master_delta, gm_delta,
       winrate_delta AS pro_delta, delta_significant AS pro_significant
FROM dated LEFT JOIN ladder USING (season_bnet_id, matchup)
