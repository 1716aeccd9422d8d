-- The served seasons, newest first.
-- uses: serve_profile
SELECT DISTINCT season_bnet_id,
       (dense_rank() OVER (ORDER BY season_bnet_id DESC))::INT AS position,
       season_bnet_id = max(season_bnet_id) OVER () AS is_current
FROM serve_profile
WHERE season_bnet_id IS NOT NULL
