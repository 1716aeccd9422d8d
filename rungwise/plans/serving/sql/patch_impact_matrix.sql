-- One row per version, with the last release's shift of each matchup.
-- uses: serve_patch_event
WITH versions AS (
    SELECT version, min(release_ts) AS first_release,
           arg_max(event, release_ts) FILTER (matchup = 'PvT') AS pvt,
           arg_max(event, release_ts) FILTER (matchup = 'TvZ') AS tvz,
           arg_max(event, release_ts) FILTER (matchup = 'ZvP') AS zvp
    FROM serve_patch_event event
    GROUP BY version
)
SELECT version, (row_number() OVER (ORDER BY first_release, version NULLS LAST))::INT AS position,
       pvt.delta_pct AS pvt_delta_pct, pvt.delta_significant AS pvt_significant,
       pvt.games_pre AS pvt_games_pre, pvt.games_post AS pvt_games_post,
       tvz.delta_pct AS tvz_delta_pct, tvz.delta_significant AS tvz_significant,
       tvz.games_pre AS tvz_games_pre, tvz.games_post AS tvz_games_post,
       zvp.delta_pct AS zvp_delta_pct, zvp.delta_significant AS zvp_significant,
       zvp.games_pre AS zvp_games_pre, zvp.games_post AS zvp_games_post
FROM versions
